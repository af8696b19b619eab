import shop_rows
from shopflow.sources.topics import read_topic_stream
from shopflow.streaming.cache import CachedDimension, start_cached_lookup_stream


class Clock:
    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now


def test_snapshot_reloads_only_when_older_than_ttl(spark):
    names = {"v": "Bo"}  # the stored user's name; made up for the test
    clock = Clock()
    cache = CachedDimension(lambda: spark.createDataFrame([(1, names["v"])], "rowKey int, uname string"), 10, clock)
    assert cache.get().first().uname == "Bo"  # loaded at 0 s
    clock.now, names["v"] = 1.0, "Bob"  # renamed at 1 s
    clock.now = 9.0
    assert cache.get().first().uname == "Bo"  # 9 s: still the old snapshot
    clock.now = 11.0
    assert cache.get().first().uname == "Bob"  # 11 s: reloaded
    cache.release()


def test_stream_joins_each_batch_to_the_cached_users(spark, tmp_path):
    messages = shop_rows.order_messages()
    for at in (0, 4, 8):  # three files, one micro-batch each; the last also repeats the first message
        part = shop_rows.frame(spark, messages[at : at + 4] + messages[: at // 8]).coalesce(1)
        part.write.mode("append").parquet(f"{tmp_path}/orders")
    times, loads = iter([0, 6, 12]), []  # seconds at which the batches ask for the users

    def load():
        loads.append(f"load {len(loads)}")
        rows = [(uid, loads[-1], shop_rows.T0, 0, 0) for uid in (1, 2, 3, 4)]
        return spark.createDataFrame(rows, "uid int, uname string, timestamp timestamp, partition int, offset long")

    users = CachedDimension(load, 10, lambda: next(times))
    stream = read_topic_stream(spark, f"{tmp_path}/orders", max_files_per_trigger=1)
    start_cached_lookup_stream(stream, users, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    users.release()
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    found = {r.offset: r.uname for r in rows}
    assert len(rows) == len(found)
    assert found == {row[0]: "load 0" if row[0] < 8 else "load 1" for row in shop_rows.ORDERS if row[3] in (1, 2, 3, 4)}
