"""Keyed dimension tables built from decoded user and product records.

A dimension holds one row per id: the id as row key and one column family
``f`` with the attributes of the id's last accepted record in arrival order.
Attributes are stored as text, null written as ``""``; a later record replaces
every attribute, so an earlier address never survives a record without one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.attributes import stored_text
from shopflow.operators.ordering import DEFAULT_BUCKET_SECONDS, latest_per_key, next_in_order
from shopflow.schemas import ARRIVAL_ORDER

# Stored attribute name for each message field, per dimension.
USER_ATTRIBUTES = {"userName": "uname", "sex": "sex", "address": "address"}
PRODUCT_ATTRIBUTES = {"productName": "pname", "productType": "pt"}


def accepted_users(user_records: DataFrame) -> DataFrame:
    """User records that can be stored: a non-null ``userID``; attributes as stored text.

    Columns: envelope position, ``uid`` and the stored attribute names.
    """
    keep = [c for c in ("topic", "partition", "offset", "timestamp") if c in user_records.columns]
    return user_records.where(F.col("userID").isNotNull()).select(
        *keep,
        F.col("userID").alias("uid"),
        *[stored_text(src).alias(dst) for src, dst in USER_ATTRIBUTES.items()],
    )


def accepted_products(product_records: DataFrame) -> DataFrame:
    """Product records that can be stored: a non-null ``productID``; attributes as stored text."""
    keep = [c for c in ("topic", "partition", "offset", "timestamp") if c in product_records.columns]
    return product_records.where(F.col("productID").isNotNull()).select(
        *keep,
        F.col("productID").alias("pid"),
        *[stored_text(src).alias(dst) for src, dst in PRODUCT_ATTRIBUTES.items()],
    )


def _keyed_table(accepted: DataFrame, key: str, attributes: list[str], order_cols) -> DataFrame:
    latest = latest_per_key(accepted, [key], order_cols, attributes)
    return latest.select(
        F.col(key).alias("rowKey"),
        F.struct(F.col(key), *[F.col(a) for a in attributes]).alias("f"),
    )


def user_table(accepted: DataFrame, order_cols=ARRIVAL_ORDER) -> DataFrame:
    """Keyed user table ``rowKey INT, f STRUCT<uid, uname, sex, address>`` from accepted records."""
    return _keyed_table(accepted, "uid", list(USER_ATTRIBUTES.values()), order_cols)


def product_table(accepted: DataFrame, order_cols=ARRIVAL_ORDER) -> DataFrame:
    """Keyed product table ``rowKey INT, f STRUCT<pid, pname, pt>`` from accepted records."""
    return _keyed_table(accepted, "pid", list(PRODUCT_ATTRIBUTES.values()), order_cols)


def user_versions(accepted: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every accepted user record as a version, current from its timestamp until the
    timestamp of the user's next record (null for the last one)."""
    versions = next_in_order(
        accepted, ["uid"], ARRIVAL_ORDER, "timestamp", "valid_to", bucket_seconds=bucket_seconds
    )
    return versions.select(
        F.col("uid").alias("userID"),
        "partition",
        "offset",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        "uname",
        "sex",
        "address",
    )


def attribute_changes(
    accepted: DataFrame, key: str, attributes: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Accepted records whose stored attributes differ from the previous record of the same key.

    A key's first record is not a change, nor is a record equal to the one
    before it. Returns the key and the changing record's ``partition``,
    ``offset`` and ``timestamp``. Each record is paired with the next one of
    its key by the time-bucketed scan, so a key with a long history is spread
    over many tasks.
    """
    position = ["partition", "offset", "timestamp"]
    rows = accepted.withColumn("__rec", F.struct(*position, *attributes))
    paired = next_in_order(rows, [key], ARRIVAL_ORDER, "__rec", "__next", bucket_seconds=bucket_seconds)
    differs = [~F.col(f"__next.{a}").eqNullSafe(F.col(a)) for a in attributes]
    changed = paired.where(F.col("__next").isNotNull() & reduce(lambda x, y: x | y, differs))
    return changed.select(key, *[F.col(f"__next.{c}").alias(c) for c in position])
