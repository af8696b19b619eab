"""The totals changelog as a stream: adds and retractions as orders arrive.

Spark has no retract mode, and a second aggregation after an update-mode one
is refused, so the changelog is a stateful operator of its own:
``applyInPandasWithState`` keyed by the totals group. The state of a group is
its running totals. A micro-batch hands each group its new orders in no set
order, so they are sorted by arrival and scanned with cumulative sums (no
per-row Python loop). The rules are those of the batch changelog: a new group
emits an add, a change emits a retraction of the previous totals and an add of
the new ones, an unchanged total emits nothing.

A group's orders of one micro-batch meet in one task; the trigger's batch
size (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) bounds that work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopflow.functions.decode import KEPT, decode_messages
from shopflow.operators.lookup import lookup_join
from shopflow.schemas import MESSAGE_SCHEMAS, TOTALS_KEYS

CHANGELOG_SCHEMA = (
    "partition INT, offset BIGINT, timestamp TIMESTAMP, is_add BOOLEAN, userName STRING, productType STRING, "
    "productName STRING, buyDate STRING, productCount BIGINT, totalMoney DOUBLE"
)
# Running totals of one group: orders seen, quantity and revenue (null until a value is seen).
STATE_SCHEMA = "seen BIGINT, q_known BOOLEAN, q BIGINT, m_known BOOLEAN, m DOUBLE"

_OUT_COLUMNS = [
    "partition", "offset", "timestamp", "is_add", *TOTALS_KEYS, "productCount", "totalMoney",
]


def _running(values: pd.Series, known0: bool, start) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Running sums with null as "nothing yet": (known_before, before, known_after, after)."""
    present = values.notna().to_numpy()
    filled = values.fillna(0).to_numpy()
    cum = np.cumsum(filled)
    seen = np.cumsum(present)
    base = start if known0 else 0
    known_after = known0 | (seen > 0)
    after = base + cum
    known_before = np.concatenate([[known0], known_after[:-1]])
    before = np.concatenate([[base], after[:-1]])
    return known_before, before, known_after, after


def _apply_orders(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["timestamp", "partition", "offset"], kind="stable", ignore_index=True)
    if state.exists:
        seen0, qk0, q0, mk0, m0 = state.get
    else:
        seen0, qk0, q0, mk0, m0 = 0, False, 0, False, 0.0
    qty = pd.Series(rows["productCount"].to_numpy(dtype="float64", na_value=np.nan))
    rev = pd.Series(rows["money"].to_numpy(dtype="float64", na_value=np.nan)) * qty
    qkb, qb, qka, qa = _running(qty, bool(qk0), int(q0 or 0))
    mkb, mb, mka, ma = _running(rev, bool(mk0), float(m0 or 0.0))
    first = np.zeros(len(rows), dtype=bool)
    if seen0 == 0 and len(rows):
        first[0] = True
    q_same = (qkb == qka) & (~qka | (qb == qa))
    m_same = (mkb == mka) & (~mka | (mb == ma))
    changed = first | ~(q_same & m_same)
    out = []
    for is_add, known_q, q, known_m, m, mask in (
        (False, qkb, qb, mkb, mb, changed & ~first),
        (True, qka, qa, mka, ma, changed),
    ):
        part = rows.loc[mask, ["partition", "offset", "timestamp"]].copy()
        part["is_add"] = is_add
        for i, name in enumerate(TOTALS_KEYS):
            part[name] = key[i]
        part["productCount"] = pd.array(np.where(known_q[mask], q[mask], 0), dtype="Int64")
        part.loc[~known_q[mask], "productCount"] = pd.NA
        part["totalMoney"] = np.where(known_m[mask], m[mask], np.nan)
        out.append(part)
    if len(rows):
        state.update((int(seen0) + len(rows), bool(qka[-1]), int(qa[-1]), bool(mka[-1]), float(ma[-1])))
    result = pd.concat(out, ignore_index=True)
    # Retractions sort before the add of the same order.
    yield result.sort_values(["timestamp", "partition", "offset", "is_add"], kind="stable")[_OUT_COLUMNS]


def streaming_changelog(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """The retract changelog of an order message stream against fixed dimensions."""
    decoded = decode_messages(orders, MESSAGE_SCHEMAS["order"])
    accepted = decoded.where(F.col("outcome") == KEPT).drop("outcome", "value")
    unique = accepted.dropDuplicates(["topic", "partition", "offset"])
    keyed = unique.where(F.col("userID").isNotNull() & F.col("productID").isNotNull())
    prod = products.select(F.col("rowKey").alias("__pkey"), F.col("f.pname").alias("productName"),
                           F.col("f.pt").alias("productType"))
    user = users.select(F.col("rowKey").alias("__ukey"), F.col("f.uname").alias("userName"))
    matched = lookup_join(lookup_join(keyed, prod, "productID", "__pkey"), user, "userID", "__ukey")
    rows = matched.select(*TOTALS_KEYS, "partition", "offset", "timestamp", "productCount", "money")
    return rows.groupBy(*TOTALS_KEYS).applyInPandasWithState(
        _apply_orders, CHANGELOG_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_changelog_stream(
    orders: DataFrame,
    users: DataFrame,
    products: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the changelog to ``out_path`` (Parquet); the file sink makes it exactly-once."""
    log = streaming_changelog(orders, users, products)
    writer = log.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(out_path)
