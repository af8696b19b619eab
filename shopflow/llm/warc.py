"""Content-addressed WARC archive: payload bytes stored once, record headers kept apart, records rebuilt by joins.

An archive is a folder of two Parquet tables:

* ``payloads``: ``digest`` (SHA-256, lower-case hex) and ``payload``, one row per distinct payload;
* ``headers``: ``digest`` and ``head``, the exact bytes of every record before its payload: the WARC header
  lines and, after an empty line, the HTTP header lines.

A record is its ``head``, its payload unless it is a revisit, and two line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"
LEAST_SHARED_BYTES = 100  # equal payloads of fewer bytes are all full responses
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = LINE_END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _head(first_id: Column) -> Column:
    """Header lines of a record; ``first_id`` is null for responses and names the response of a revisit."""
    revisit = F.col("revisit")
    block = F.lit(len(_HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    # A line end inside a URL would start a new header line.
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_name(first_id))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")),
    ]
    return F.concat(F.concat_ws(LINE_END, *lines), F.lit(2 * LINE_END + _HTTP_HEAD))


def write_archive(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_shared_bytes: int = LEAST_SHARED_BYTES,
) -> None:
    """Write one record per page to a new archive; the payload is the html in UTF-8.

    Of the records with equal payloads of at least ``least_shared_bytes``, that with the smallest id is a
    response and the others revisit it; records with smaller payloads are all responses. A null html is an
    empty payload, a null url leaves its header line out, a null id comes after all others. Rows that share
    the smallest id and the payload are all responses. Other columns are ignored.

    Payloads never travel by digest alone, so a payload that a third of the pages share is spread over tasks.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("n_bytes"), F.sha2("payload", 256).alias("digest")
    )
    # The second hash and the length prove that the bytes behind one digest are equal.
    proof = F.struct("n_bytes", F.xxhash64("payload"))
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    firsts = records.groupBy("digest").agg(
        F.min(order)["id"].alias("first_id"), F.min(proof).alias("least"), F.max(proof).alias("most")
    )
    firsts = firsts.select(
        "digest",
        F.when(F.col("least") == F.col("most"), F.col("first_id"))
        .otherwise(F.raise_error(F.concat(F.lit("different payloads with digest "), F.col("digest"))))
        .alias("first_id"),
    )
    named = F.coalesce(F.col("id").cast("string"), F.lit(""))
    holders = firsts.select("digest", F.coalesce(F.col("first_id").cast("string"), F.lit("")).alias("named"))
    stored = records.withColumn("named", named).join(holders, ["digest", "named"], "left_semi")
    # Rows repeated with one id would store their payload again. Both keys, as the join has already dealt by them.
    stored = stored.dropDuplicates(["digest", "named"]).select("digest", "payload")
    stored.write.option("compression", "zstd").parquet(f"{path}/payloads")
    told = records.drop("payload").withColumn("date", F.lit(date)).join(firsts, "digest")
    revisit = (F.col("n_bytes") >= least_shared_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    told.withColumn("revisit", revisit).select("digest", _head(F.col("first_id")).alias("head")).write.parquet(
        f"{path}/headers"
    )


def header_field(name: str, head: Column | str = "head") -> Column:
    """Value of a WARC header line; null where the record has none."""
    lines = F.substring_index(head, 2 * LINE_END, 1)
    found = F.regexp_extract(lines, rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(lines.contains(f"{LINE_END}{name}: "), found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``head``, ``digest``, ``n_bytes`` and ``payload``, that of revisits included.

    Stored bytes that no longer have their digest raise an error, as does a record without its payload. Leave out ``payload``, and it never leaves
    the task that reads it.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    payloads = payloads.select(
        "digest", "payload", F.when(intact, F.octet_length("payload")).otherwise(damaged).cast("long").alias("n_bytes")
    )
    records = spark.read.parquet(f"{path}/headers").join(payloads, "digest", "left")
    missing = F.raise_error(F.concat(F.lit("no payload "), F.col("digest")))
    return records.select("head", "digest", F.coalesce("n_bytes", missing.cast("long")).alias("n_bytes"), "payload")


def warc_records(records: DataFrame) -> DataFrame:
    """The exact bytes of each record, as column ``record``, from what :func:`read_archive` returns."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.select(F.concat(F.encode("head", "UTF-8"), body, F.lit((2 * LINE_END).encode())).alias("record"))


def describe_records(records: DataFrame, id_type: str = "long") -> DataFrame:
    """What the headers of the records say, with the size of their payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    named = lambda field: F.nullif(F.regexp_extract(header_field(field), "^<urn:page:(.*)>$", 1), F.lit("")).cast(id_type)
    return records.select(
        named("WARC-Record-ID").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.regexp_extract(header_field("WARC-Payload-Digest"), "^sha256:(.*)$", 1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        named("WARC-Refers-To").alias("refers_to"),
    )
