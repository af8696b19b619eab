"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

SHOP_TABLES = [
    "user_topic",
    "product_topic",
    "order_topic",
    "browse_topic",
    "browse_users",
    "browse_products",
    "saved_totals",
]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def _split(row):
    """(exact part, float part) of a row: floats are compared with a tolerance."""
    exact = tuple(None if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b)
    )


def multiset(rows) -> Counter:
    return Counter(_norm(tuple(r)) for r in rows)


def diff_rows(got, expected, rel: float = 1e-9) -> tuple[list, list]:
    """Rows only in ``got`` and rows only in ``expected``; doubles match within ``rel``."""
    left, right = {}, {}
    for rows, side in ((got, left), (expected, right)):
        for r in rows:
            exact, floats = _split(tuple(r))
            side.setdefault(exact, []).append(floats)
    only_got, only_expected = [], []
    for exact in set(left) | set(right):
        a = sorted(left.get(exact, []), key=lambda t: [(math.isnan(x), x) for x in t])
        b = sorted(right.get(exact, []), key=lambda t: [(math.isnan(x), x) for x in t])
        unmatched_b = list(b)
        for fa in a:
            hit = next((i for i, fb in enumerate(unmatched_b) if _close(fa, fb, rel)), None)
            if hit is None:
                only_got.append((exact, fa))
            else:
                unmatched_b.pop(hit)
        only_expected.extend((exact, fb) for fb in unmatched_b)
    return only_got, only_expected


def diff(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> tuple[list, list]:
    """(rows only Spark returns, rows only DuckDB returns)."""
    cols, expected = duck_rows(data_dir, sql)
    assert sorted(spark_df.columns) == sorted(cols)
    got = spark_df.select(*cols).collect()
    return diff_rows(got, expected, rel)
