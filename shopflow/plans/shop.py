"""Access to one folder of shop tables: topic exports, decoded records and dimensions.

Every job reads through :class:`ShopData`, which names each table once and
applies the shared rules: copies of a message count once, records are decoded
with their topic's schema, dimensions keep the last accepted record per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.decode import KEPT, REJECTED, decode_messages
from shopflow.operators.dimensions import (
    accepted_products,
    accepted_users,
    product_table,
    user_table,
)
from shopflow.schemas import ENVELOPE, MESSAGE_SCHEMAS
from shopflow.sources.stores import keyed_table_scan, parquet_table_scan, result_store_scan, table_path
from shopflow.sources.topics import distinct_messages, read_topic_export, topic_path

# Names a message; copies are equal in every other column, too.
MESSAGE_ID = ["topic", "partition", "offset"]


class ShopData:
    """Tables of one shop folder, read lazily; nothing runs until an action.

    ``decoded`` optionally maps topics to already decoded messages (see
    :func:`stage_decoded`); those topics are then not parsed again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, decoded: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._decoded = dict(decoded or {})

    # Raw messages -------------------------------------------------------
    def messages(self, topic: str) -> DataFrame:
        """The topic export as delivered, copies included."""
        return read_topic_export(self.spark, topic_path(self.data_dir, topic))

    def distinct(self, topic: str, *columns: str) -> DataFrame:
        """One row per message of the topic.

        With ``columns``, only the message's position and these travel through the shuffle.
        """
        messages = self.messages(topic)
        return distinct_messages(messages.select(*MESSAGE_ID, *columns) if columns else messages)

    def decoded(self, topic: str) -> DataFrame:
        """Every message, copies included, with its ``outcome`` and decoded fields."""
        if topic in self._decoded:
            return self._decoded[topic]
        return decode_messages(self.messages(topic), MESSAGE_SCHEMAS[topic])

    def outcomes(self, topic: str, *columns: str) -> DataFrame:
        """Every distinct message's position and decoding ``outcome``, with the given columns."""
        return distinct_messages(self.decoded(topic).select(*MESSAGE_ID, "outcome", *columns))

    def records(self, topic: str) -> DataFrame:
        """Kept messages of the topic, decoded: envelope position plus typed fields.

        Decoding runs before the de-duplicating shuffle, so only the typed
        columns travel over the network.
        """
        kept = self.decoded(topic).where(F.col("outcome") == KEPT).drop("outcome", "value")
        return distinct_messages(kept)

    # Accepted records and dimensions -------------------------------------
    def accepted_users(self) -> DataFrame:
        return accepted_users(self.records("user"))

    def accepted_products(self) -> DataFrame:
        return accepted_products(self.records("product"))

    def orders(self) -> DataFrame:
        return self.records("order")

    def user_table(self, cut=None) -> DataFrame:
        """Keyed user table from the whole topic, or from messages up to ``cut`` (an aware datetime)."""
        accepted = self.accepted_users()
        if cut is not None:
            accepted = accepted.where(F.col("timestamp") <= F.lit(cut))
        return user_table(accepted)

    def product_table(self, cut=None) -> DataFrame:
        accepted = self.accepted_products()
        if cut is not None:
            accepted = accepted.where(F.col("timestamp") <= F.lit(cut))
        return product_table(accepted)

    # Stores ---------------------------------------------------------------
    def browse_users(self) -> DataFrame:
        return keyed_table_scan(self.spark, table_path(self.data_dir, "browse_users"))

    def browse_products(self) -> DataFrame:
        return parquet_table_scan(self.spark, table_path(self.data_dir, "browse_products"))

    def saved_totals(self) -> DataFrame:
        return result_store_scan(self.spark, table_path(self.data_dir, "saved_totals"))


def stage_decoded(shop: ShopData, topics: list[str], folder: str) -> ShopData:
    """Decode each topic once into a Parquet table under ``folder`` and read it back.

    Jobs that need both the rejects and the records of a topic (a backfill)
    then parse every message once, and the written table cuts the lineage: a
    lost executor re-reads staged rows instead of re-parsing JSON. Rows are
    partitioned by outcome; only rejects keep their raw payload.
    """
    staged = {}
    for topic in topics:
        schema = MESSAGE_SCHEMAS[topic]
        path = f"{folder}/{topic}"
        decoded = shop.decoded(topic)
        decoded.withColumn("value", F.when(F.col("outcome") == REJECTED, F.col("value"))).write.mode(
            "overwrite"
        ).partitionBy("outcome").parquet(path)
        columns = T.StructType(ENVELOPE.fields + schema.fields + [T.StructField("outcome", T.StringType())])
        staged[topic] = shop.spark.read.schema(columns).parquet(path).select(*decoded.columns)
    return ShopData(shop.spark, shop.data_dir, {**shop._decoded, **staged})
