from datetime import datetime, timezone

from pyspark.sql import functions as F

from shopflow.functions.times import event_time_millis, time_format

# (eventTime, expected epoch milliseconds at +08:00); made up for the test.
CASES = [
    ("2016-01-01 10:02:00", 1451613720000),
    ("1988-07-01 12:00:00", 583732800000),
    ("2016-01-01T10:02:00", None),
    ("2016-02-30 10:00:00", None),
    ("2026-04-31 10:00:00", None),
    ("2026-05-04 24:00:00", None),
    ("2026-05-04 22:27:20 ", None),
    ("2026-05-04 15:54:25.250", None),
    ("1777894016264", None),
    ("20260-05-04 10:00:00", None),
    (None, None),
]


def test_event_time_millis(spark):
    df = spark.createDataFrame(CASES, "t string, expected long")
    got = df.select(event_time_millis("t").alias("ms"), "expected").collect()
    assert [r.ms for r in got] == [r.expected for r in got]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2016-01-01 10:02:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(event_time_millis("t")).first()[0] == 1451613720000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_format_zone_and_row_patterns(spark):
    ts = datetime(2026, 5, 7, 23, 30, 5, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts, "yyyy-MM-dd HH:mm:ss"), (ts, "HH:mm"), (None, "HH:mm"), (ts, None)], "ts timestamp, p string")
    rows = df.select(time_format("ts", F.col("p"), "Asia/Shanghai").alias("s")).collect()
    assert [r.s for r in rows] == ["2026-05-08 07:30:05", "07:30", None, None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(time_format("ts", "yyyy-MM-dd HH:mm:ss", "UTC")).first()[0] == "2026-05-07 23:30:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
