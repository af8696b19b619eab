"""Main text of web pages, found with templates deduced from the pages of one host.

Elements and texts that occur equally often on every page of a host form an
equivalence class. Classes found on most pages nest into the host's template;
what varies lies in the slots between its elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.urls import url_host

# Comments, elements whose content is no text, and tags.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?/][^>]*>|<(?=[a-z/!][^>]*\Z)[^>]*\Z""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_HIDDEN_ATTRIBUTE = re.compile(r"""(?:"[^"]*"|'[^']*'|[^"'])*?(?<![^\s"'])hidden(?![^\s=/])""", re.IGNORECASE)

# Elements that hold other blocks, and those that only end the current block.
CONTAINERS = frozenset(
    "html head body title header footer nav aside main article section div form fieldset button select dialog menu"
    " table ul ol dl figure details".split()
)
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption summary option label".split())
MAIN = frozenset(["article", "main"])
WHOLE_PAGE = frozenset(["html", "body"])
# First words of names that tell a container's state, such as has-sidebar, not its part in the page.
STATES = frozenset("has no with without is".split())
_IS_HIDDEN = "[hidden]"
# Elements, and words in class or id names, that mark what surrounds an article.
PAGE_PARTS = frozenset("head title header footer nav masthead navbar".split())
ASIDES = frozenset(
    "aside form fieldset button select dialog menu ad ads advert advertisement banner promo sponsor sponsored"
    " breadcrumb breadcrumbs sidebar widget comment comments reply replies respond disqus notice notices cookie"
    " cookies consent popup modal share sharing social related recommended newsletter subscribe signup login search"
    " pagination".split()
) | {_IS_HIDDEN}


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries, and the containers around it."""

    path: tuple[str, ...]
    text: str


def _element(tag: str, attributes: str) -> str:
    """Tag and words of its names, joined by dots; ``[hidden]`` marks what readers never see."""
    if not attributes:
        return tag
    words = [tag]
    for name in " ".join("".join(groups) for groups in _NAMES.findall(attributes)).split():
        parts = re.findall(r"[a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        words += ["-".join(parts)] if parts and parts[0] in STATES else parts
        if name.lower() == "hidden" and tag not in MAIN:
            words.append(_IS_HIDDEN)
    if _HIDDEN.search(attributes) or ("hidden" in attributes.lower() and _HIDDEN_ATTRIBUTE.match(attributes)):
        words.append(_IS_HIDDEN)
    return ".".join(words)


def page_blocks(html: str | None) -> Iterator[Block]:
    """All blocks of a page in order, with decoded text and single spaces.

    Unclosed elements end with their container; a stray end tag only ends a block.
    """
    html, path, pieces, at = html or "", [], [], 0
    for match in _MARKUP.finditer(html):
        pieces.append(html[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag not in CONTAINERS and tag not in BREAKS:
            if tag in ("br", "img", "input", "wbr"):
                pieces.append(" ")
            continue
        if text := " ".join(unescape("".join(pieces)).split()):
            yield Block(tuple(path), text)
        pieces = []
        if tag in CONTAINERS:
            if not match[2]:
                path.append(_element(tag, match[4]))
            elif any(e.split(".")[0] == tag for e in path):
                while path.pop().split(".")[0] != tag:
                    pass
    pieces.append(html[at:])
    if text := " ".join(unescape("".join(pieces)).split()):
        yield Block(tuple(path), text)


def _page_tokens(html: str | None) -> Counter:
    """How often each container and each text in a container occurs on a page."""
    tokens = Counter({"": 1})
    for block in page_blocks(html):
        for depth in range(1, len(block.path) + 1):
            tokens["/".join(block.path[:depth])] += 1
        tokens[_text_token(block)] += 1
    return tokens


def _text_token(block: Block) -> str:
    return f"{'/'.join(block.path)}\t{crc32(block.text.encode('utf-8', 'replace')):08x}"


def nested_texts(classes: list[list[str]]) -> list[str]:
    """Texts that belong to the template made of the equivalence ``classes`` of one host.

    An element lies in a slot of the nearest element around it that is of another class.
    A class whose tokens lie in several slots met by chance and falls apart into one class per
    slot. A text is part of the template when its class still holds an element there.
    """
    class_of = {token: n for n, tokens in enumerate(classes) for token in tokens if "\t" not in token}

    def slot(token: str, n: int) -> str:
        path = token.partition("\t")[0] if "\t" in token else token.rpartition("/")[0]
        while path and class_of.get(path, n) == n:
            path = path.rpartition("/")[0]
        return path

    held = {(n, slot(token, n)) for token, n in class_of.items()}
    return [t for n, tokens in enumerate(classes) for t in tokens if "\t" in t and (n, slot(t, n)) in held]


def host_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Template texts of every host with three or more pages: ``host`` and ``texts``.

    A token's occurrence vector (its count on every page) is summed up as one
    hash, so tokens with equal vectors meet in an equivalence class without
    any task holding a host's pages. Classes count as valid when they occur on
    at least half of the pages and hold an element; single texts need three pages.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (host, key, token, n)
                for host, key, html in zip(batch["host"], batch["page"], batch["html"])
                for token, n in _page_tokens(html).items()
            ]
            yield pd.DataFrame(found, columns=["host", "page", "token", "n"])

    @F.pandas_udf("array<string>")
    def texts(hosts: pd.Series) -> pd.Series:
        return hosts.map(nested_texts)

    occurrences = pages.select(
        url_host(F.col(url_col)).alias("host"), F.xxhash64(url_col, html_col).alias("page"), F.col(html_col).alias("html")
    ).mapInPandas(tokens, "host string, page long, token string, n int")
    vectors = occurrences.groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector")
    )
    classes = vectors.groupBy("host", "pages", "vector").agg(
        F.collect_set(F.when(~F.contains("token", F.lit("\t")) | (F.col("pages") >= 3), F.col("token"))).alias("tokens")
    )
    size = pages.groupBy(url_host(F.col(url_col)).alias("host")).agg(F.count(F.lit(1)).alias("host_pages")).where("host_pages >= 3")
    return (
        classes.join(size, "host")
        .where((2 * F.col("pages") >= F.col("host_pages")) & F.exists("tokens", lambda t: ~F.contains(t, F.lit("\t"))))
        .groupBy("host")
        .agg(F.collect_list("tokens").alias("classes"))
        .select("host", texts("classes").alias("texts"))
    )


def _is_surrounding(path: tuple[str, ...]) -> bool:
    """Whether a slot lies in a menu, notice, advert or the like; an article may have a header of its own.

    Names of the whole page, of articles and of what encloses the main element say nothing about the text in them.
    """
    tags = [element.split(".", 1)[0] for element in path]
    main = tags.index("main") if "main" in tags else -1
    inside = False
    for depth, (tag, element) in enumerate(zip(tags, path)):
        if tag in WHOLE_PAGE:
            continue
        words = element.split(".")
        if tag in MAIN or depth < main:
            inside = inside or tag in MAIN
            if _IS_HIDDEN in words:
                return True
            continue
        if not ASIDES.isdisjoint(words) or "nav" in words or "footer" in words:
            return True
        if not inside and not PAGE_PARTS.isdisjoint(words):
            return True
    return False


def main_text(html: str | None, template: frozenset[str]) -> str:
    """Text of the slots that hold the article, blocks joined by an empty line.

    An article or main element is a slot of the template as a whole: all its text counts but that of parts that
    surround an article. On pages without one, the slots are what the ``template`` leaves. Where that is
    nothing, most pages of the host are copies of one article, which is kept.
    """
    articles, others = [], []
    for block in page_blocks(html):
        if not _is_surrounding(block.path):
            if any(element.split(".")[0] in MAIN for element in block.path):
                articles.append(block.text)
            else:
                others.append((block.text, _text_token(block) in template))
    varying = [text for text, fixed in others if not fixed]
    return "\n\n".join(articles or varying or [text for text, _ in others])


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Main text of every page.

    Null and empty html give an empty text. Pages without a host share one
    template. Repeated pages give repeated rows; other columns are ignored.

    Returns ``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points).
    """

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(t)) for h, t in zip(htmls, templates)], dtype="object")

    templates = host_templates(pages, url_col, html_col).withColumnRenamed("host", "of_host")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return (
        rows.join(templates, url_host(F.col("url")) == F.col("of_host"), "left")
        .withColumn("text", extract("html", F.coalesce("texts", F.array().cast("array<string>"))))
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))
    )
