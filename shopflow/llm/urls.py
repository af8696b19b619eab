"""URL rules whose block decisions also reach redirect and canonical aliases."""

from __future__ import annotations

from dataclasses import dataclass
from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, below a path prefix."""

    verdict: str  # "allow" or "block"
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lowered, F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Name and verdict of the longest fitting rule, or null; equal lengths prefer allow."""
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "allow", r.name))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in reversed(ranked):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        answer = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, answer).otherwise(found)
    return found


def resolve_link(url: str, base: str, link: str) -> str | None:
    """The absolute URL that a link in a page's markup leads to; None for a malformed one."""
    link = unescape(link).strip()
    if "://" in link.split("?")[0].split("#")[0]:
        return link
    try:
        return urljoin(urljoin(url, unescape(base).strip()), link)
    except ValueError:
        return None


def page_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges ``(url, alias)`` from canonical links and immediate refresh redirects in pages.

    Links are decoded and resolved against the page's base element and URL.
    """

    @F.pandas_udf("string")
    def resolved(urls: pd.Series, bases: pd.Series, links: pd.Series) -> pd.Series:
        return pd.Series([resolve_link(*row) for row in zip(urls, bases, links)], dtype="object")

    html = F.col(html_col)
    canonical = F.regexp_extract(html, r"(?i)<link\b(?=[^>]*\brel=[\"']?canonical\b)[^>]*\bhref=[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(
        html, r"(?i)<meta\b(?=[^>]*\bhttp-equiv=[\"']?refresh\b)[^>]*\burl=[\"']?([^\"'\s>]+)", 1
    )
    base = F.regexp_extract(html, r"(?i)<base\b[^>]*\bhref=[\"']?([^\"'\s>]+)", 1)
    links = pages.select(
        F.col(url_col).alias("url"), base.alias("base"), F.explode(F.array(canonical, refresh)).alias("link")
    ).where("link != '' and url is not null")
    return links.select("url", resolved("url", "base", "link").alias("alias")).where("alias like '%://%'")


def filter_urls(
    pages: DataFrame,
    rules: list[UrlRule],
    aliases: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every page by its own rule, else by the rules of its aliases.

    ``aliases`` holds redirect and canonical edges between URLs; URLs joined by
    them count as one resource. A page without a rule of its own is blocked
    when a URL of its resource is blocked and none is explicitly allowed;
    otherwise it is allowed. Null URLs, and those without ``://``, have empty host and
    path, fit no rule and are allowed. Repeated pages give repeated rows.

    Returns ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.
    """
    src, dst = aliases.columns
    groups = connected_components(aliases)
    members = (
        aliases.select(F.explode(F.array(src, dst)).alias("member"))
        .where("member is not null")
        .distinct()
        .join(groups, F.col("member") == F.col("node"), "left")
        .select("member", F.coalesce("component", "member").alias("resource"))
    )
    own = matching_rule(url_host(F.col("member")), url_path(F.col("member")), rules)["verdict"]
    verdicts = members.groupBy("resource").agg(
        F.max(F.when(own == "allow", 1).otherwise(0)).alias("allowed"),
        F.max(F.when(own == "block", 1).otherwise(0)).alias("blocked"),
    )
    spread = (
        members.join(verdicts.where("blocked = 1 and allowed = 0"), "resource")
        .select("member", F.lit("block").alias("inherited"))
    )
    judged = pages.select(
        F.col(id_col).alias("page"),
        F.col(url_col).alias("member"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(spread, "member", "left").select(
        F.col("page").alias(id_col),
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )
