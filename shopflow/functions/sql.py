"""SQL surface: named views over streams and SQL functions for formatting and lookups.

* :func:`register_browse_view` names decoded browse events as a view with the
  six browse fields, so they can be queried with SQL text.
* :func:`register_time_format` makes ``time_format(ts, pattern)`` callable from SQL.
* :func:`register_lookup_function` makes a keyed table callable from SQL as a
  table function of its key, joined laterally: ``FROM orders o, LATERAL t_user(o.userID)``.
  Catalyst turns the lateral call into an ordinary join.

All are temporary: they live as long as the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.functions.times import SKIPPED_TIME

# Fields of the browse view, in order.
BROWSE_VIEW_FIELDS = ["userID", "eventTime", "eventTimeTimestamp", "eventType", "productID", "productPrice"]

# Query selecting every field of the browse view.
BROWSE_VIEW_QUERY = "SELECT userID, eventTime, eventTimeTimestamp, eventType, productID, productPrice FROM {view}"


def register_browse_view(events: DataFrame, name: str) -> None:
    """Name a (streaming or batch) DataFrame of browse events as a view of the six fields."""
    events.select(*BROWSE_VIEW_FIELDS).createOrReplaceTempView(name)


def register_time_format(spark: SparkSession, zone: str = "UTC", name: str = "time_format") -> None:
    """Register ``name(ts TIMESTAMP, pattern STRING) RETURNS STRING``.

    Writes ``ts`` as wall-clock text in ``zone`` with a per-row pattern; null in, null out.
    """
    zone_literal = zone.replace("'", "''")
    wall = f"from_utc_timestamp(ts, '{zone_literal}')"
    shown = f"to_utc_timestamp({wall}, current_timezone())"
    shown_again = f"from_utc_timestamp({shown}, current_timezone())"
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts TIMESTAMP, pattern STRING)
        RETURNS STRING
        RETURN CASE WHEN {shown_again} != {wall} THEN raise_error('{SKIPPED_TIME}')
            ELSE date_format({shown}, pattern) END
        """
    )


def register_lookup_function(
    spark: SparkSession,
    table: DataFrame,
    name: str,
    key_type: str,
    columns: dict[str, str],
    key: str = "rowKey",
) -> None:
    """Register table function ``name(key)`` returning the rows of ``table`` with that key.

    ``columns`` maps each returned column to its SQL type, e.g. ``{"uname": "STRING"}``;
    a column may name a nested field (``f.uname``) by its leaf. The table is
    registered as view ``__{name}_table`` for the function body to read.
    """
    view = f"__{name}_table"
    table.createOrReplaceTempView(view)
    leaves = {c.split(".")[-1]: c for c in columns}
    returns = ", ".join(f"{leaf} {columns[path]}" for leaf, path in leaves.items())
    select = ", ".join(f"{path} AS {leaf}" for leaf, path in leaves.items())
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(k {key_type})
        RETURNS TABLE ({returns})
        RETURN SELECT {select} FROM {view} WHERE {key} = k
        """
    )
