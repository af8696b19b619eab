"""The result store of the sales totals, and merges into it.

* :func:`result_store` keeps running totals in the cluster's shared folder, written by one stream.
* :func:`merge_totals` puts new totals in place of stored ones, as tables.
* :func:`jdbc_upsert` stages rows in a database table in parallel, then merges
  them with one set-based statement, run by a caller-supplied function in one
  transaction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.lookup import null_safe_keys
from shopflow.schemas import TOTALS, TOTALS_KEYS
from shopflow.sinks.batches import RunningSums

MEASURES = ["productCount", "totalMoney"]


def result_store(spark: SparkSession, path: str) -> RunningSums:
    """Totals per user name, product type, product name and day; a batch opens only the days it sells on."""
    return RunningSums(spark, path, TOTALS, TOTALS_KEYS, part_by="buyDate")


def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored totals with those of ``new`` in place of all rows of the same group (null matches null).

    Stored rows of other groups stay as they are, repeated ones included.
    """
    kept = stored.join(new, null_safe_keys(stored, new, TOTALS_KEYS), "left_anti")
    return kept.unionByName(new)


def merge_statement(target: str, staging: str, keys: Sequence[str] = tuple(TOTALS_KEYS)) -> str:
    """Standard SQL ``MERGE`` replacing both measures of matching groups, null-safe.

    A unique index that treats nulls as distinct cannot find groups with a null
    column, so keys are matched with ``IS NOT DISTINCT FROM``.
    """
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
    cols = [*keys, *MEASURES]
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{m} = s.{m}' for m in MEASURES)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )


def jdbc_upsert(
    rows: DataFrame,
    url: str,
    target: str,
    staging: str,
    run_statement: Callable[[str], None],
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Stage ``rows`` in ``staging`` with parallel JDBC writes, then merge them in one statement.

    ``run_statement`` executes SQL on the database in one transaction (for
    example through the database's own Python driver); Spark has no public
    way to run arbitrary statements over JDBC. Groups are unique in ``rows``,
    so the merge is idempotent.
    """
    staged = rows.select(*[f.name for f in TOTALS.fields])
    if num_partitions:
        staged = staged.repartition(num_partitions)
    staged.write.mode("overwrite").jdbc(url, staging, properties=properties or {})
    run_statement(merge_statement(target, staging))
