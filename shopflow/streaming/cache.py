"""A dimension snapshot cached across micro-batches and reloaded when it is too old.

Lookups against a database or a keyed store are cheaper from a cached
snapshot than from a fresh read per micro-batch, at the price of staleness.
:class:`CachedDimension` bounds that staleness: the snapshot is reloaded as
soon as it is ``ttl_seconds`` old. The clock is a parameter so tests can drive
time without sleeping.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.decode import decode_messages
from shopflow.operators.lookup import lookup_as_of
from shopflow.schemas import MESSAGE_SCHEMAS
from shopflow.sinks.batches import write_batch
from shopflow.streaming.jobs import kept_records, new_messages, start_batches


class CachedDimension:
    """Holds a persisted snapshot of ``load()``; reloads it once ``ttl_seconds`` old."""

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float, clock: Callable[[], float] = time.monotonic):
        self.load = load
        self.ttl = ttl_seconds
        self.clock = clock
        self._snapshot: DataFrame | None = None
        self._loaded_at: float | None = None

    def get(self) -> DataFrame:
        now = self.clock()
        if self._snapshot is None or now - self._loaded_at >= self.ttl:
            if self._snapshot is not None:
                self._snapshot.unpersist()
            snapshot = self.load().persist()
            snapshot.count()  # take the snapshot now, not at first use
            self._snapshot, self._loaded_at = snapshot, now
        return self._snapshot

    def release(self) -> None:
        if self._snapshot is not None:
            self._snapshot.unpersist()
            self._snapshot = None


def start_cached_lookup_stream(
    orders: DataFrame,
    users: CachedDimension,
    out_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Join each micro-batch of order messages to cached user records and append the rows.

    The cache holds accepted user records with their arrival. An order takes the user's last record that
    arrived before it and that the cache knows, so its user name is never older than the cache, and a replay of old orders does not
    see later names. Rows carry ``partition, offset, userID, uname``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        with new_messages(batch, batch_id, checkpoint, may_repeat) as new:
            found = lookup_as_of(new, users.get(), "userID", "uid", ["uname"], "__user").where(F.col("__user").isNotNull())
            write_batch(found.select("partition", "offset", "userID", "__user.uname"), out_path, batch_id)

    kept = kept_records(decode_messages(orders, MESSAGE_SCHEMAS["order"])).where(F.col("userID").isNotNull())
    named = kept.select("topic", "partition", "offset", "timestamp", "userID")
    return start_batches(named, apply, checkpoint, trigger)
