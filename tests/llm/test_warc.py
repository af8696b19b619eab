"""Archives of made-up pages read back exactly."""

import hashlib

import pytest

from shopflow.llm.warc import describe_records, read_archive, warc_records, write_archive

LONG = "<p>é</p>" * 20


def pages(spark):
    rows = [
        (4, "http://a.org/4", LONG), (2, "http://a.org/2\r\nWARC-Type: x", LONG), (9, None, LONG), (None, "http://a.org/", LONG),
        (5, "http://a.org/5", "short"), (6, "http://a.org/6", "short"), (7, "http://a.org/7", None), (8, "http://a.org/8", ""),
        (10, "http://a.org/10", "z" * 3_000_000), (11, "http://a.org/11", "y" * 100), (11, "http://a.org/11", "y" * 100),
    ]
    return rows, spark.createDataFrame([(*r, "n", b"x") for r in rows], "page_id long, url string, html string, digest string, payload binary")


def test_archive_round_trip(spark, tmp_path):
    rows, table = pages(spark)
    write_archive(table, f"{tmp_path}/archive")
    records = read_archive(spark, f"{tmp_path}/archive")
    digest = lambda html: hashlib.sha256((html or "").encode()).hexdigest()
    revisits = {4: 2, 9: 2, None: 2}
    want = sorted(
        (str(i), len((h or "").encode()), digest(h), "revisit" if i in revisits else "response", revisits.get(i))
        for i, _, h in rows
    )
    assert sorted((str(r[0]), *r[1:]) for r in describe_records(records).collect()) == want
    stored = spark.read.parquet(f"{tmp_path}/archive/payloads").collect()
    assert sorted(bytes(r.payload) for r in stored) == sorted({(h or "").encode() for _, _, h in rows})
    assert sorted(bytes(r.payload) for r in records.collect()) == sorted((h or "").encode() for _, _, h in rows)
    raw = [bytes(r.record) for r in warc_records(records).collect()]
    assert len(raw) == len(rows)
    for record in raw:  # as a reader of WARC files takes a record apart
        head, block = record.split(b"\r\n\r\n", 1)
        length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert block[length:] == b"\r\n\r\n"


def test_damaged_payloads_are_noticed(spark, tmp_path):
    write_archive(pages(spark)[1], f"{tmp_path}/archive")
    wrong = spark.read.parquet(f"{tmp_path}/archive/payloads").selectExpr("digest", "cast('other' as binary) payload")
    wrong.write.parquet(f"{tmp_path}/wrong/payloads")
    spark.read.parquet(f"{tmp_path}/archive/headers").write.parquet(f"{tmp_path}/wrong/headers")
    with pytest.raises(Exception, match="damaged payload"):
        describe_records(read_archive(spark, f"{tmp_path}/wrong")).collect()


def test_empty_archive(spark, tmp_path):
    write_archive(pages(spark)[1].limit(0), f"{tmp_path}/archive")
    assert describe_records(read_archive(spark, f"{tmp_path}/archive")).count() == 0
