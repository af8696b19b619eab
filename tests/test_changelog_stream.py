"""The streaming changelog against the batch changelog, over several micro-batches."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff_rows
from shopflow.plans import changelog
from shopflow.plans.shop import ShopData
from shopflow.sources.topics import read_topic_stream
from shopflow.streaming.changelog_stream import start_changelog_stream


def test_stream_changelog_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="changelog-test-")
    landing = os.path.join(work, "landing")
    orders = spark.read.parquet(os.path.join(small_dir, "order_topic.parquet"))
    # Land the orders in three files by arrival time, so the stream sees three micro-batches.
    ordered = orders.withColumn("__part", F.ntile(3).over(Window.orderBy("timestamp")))
    for part in (1, 2, 3):
        ordered.where(F.col("__part") == part).drop("__part").coalesce(1).write.mode("append").parquet(landing)
    shop = ShopData(spark, small_dir)
    q = start_changelog_stream(
        read_topic_stream(spark, landing, max_files_per_trigger=1),
        shop.user_table(),
        shop.product_table(),
        os.path.join(work, "log"),
        os.path.join(work, "checkpoint"),
    )
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    cols = ["partition", "offset", "is_add", "userName", "productType", "productName", "buyDate",
            "productCount", "totalMoney"]
    got = spark.read.parquet(os.path.join(work, "log")).select(*cols).collect()
    expected = changelog.retract_changelog(spark, small_dir).select(*cols).collect()
    only_got, only_expected = diff_rows(got, expected)
    assert not only_got and not only_expected, (only_got[:3], only_expected[:3])
