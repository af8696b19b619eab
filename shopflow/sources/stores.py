"""Dimension stores of the browse flow: a keyed user store and a relational product table.

The keyed store has a typed row key and one struct per column family; the
product table declares an all-text schema and no key. Both are read with their
declared schemas, so a column the store lacks comes back null instead of being
guessed from data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import BROWSE_PRODUCT_TABLE, BROWSE_USER_TABLE, TOTALS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def keyed_table_scan(spark: SparkSession, path: str, schema=BROWSE_USER_TABLE) -> DataFrame:
    """A keyed store exported as Parquet: row key plus one struct per column family.

    Nested column pruning reads only the family fields a query uses.
    """
    return spark.read.schema(schema).parquet(path)


def parquet_table_scan(spark: SparkSession, path: str, schema=BROWSE_PRODUCT_TABLE) -> DataFrame:
    """A relational table exported as Parquet, read with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def jdbc_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    schema=BROWSE_PRODUCT_TABLE,
    predicates: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database table read in parallel with its declared schema.

    ``predicates`` split the read into one task per predicate (for example one
    per hash range of the key). Text columns keep their stored values:
    ``customSchema`` stops the driver from mapping them to other types.
    """
    props = dict(properties or {})
    props.setdefault(
        "customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    )
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*[f.name for f in schema.fields])


def result_store_scan(spark: SparkSession, path: str) -> DataFrame:
    """A result store exported as Parquet, with the totals record schema."""
    return spark.read.schema(TOTALS).parquet(path)
