"""Time functions: event-time parsing at a fixed offset and timestamp formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's wall clock: a fixed offset from UTC, with no daylight rules.
SHOP_OFFSET = "+08:00"

# Exact shape of a valid event time: yyyy-MM-dd HH:mm:ss with ASCII digits.
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def event_time_millis(event_time: Column | str, offset: str = SHOP_OFFSET) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` wall-clock time at a fixed offset.

    Null when the text is null, has any other shape (a ``T``, a fraction, blanks,
    a zone, a five-digit year) or names no real calendar time (hour 24, April 31).
    The offset is part of the parsed text, so the session time zone plays no part.
    """
    text = F.col(event_time) if isinstance(event_time, str) else event_time
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(offset)), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )
    return F.when(text.rlike(_EVENT_TIME_SHAPE), F.unix_millis(parsed)).cast("bigint")


SKIPPED_TIME = "the session time zone skips this wall-clock time; use a zone with a fixed offset such as UTC"


def time_format(ts: Column | str, pattern: Column | str, zone: str = "UTC") -> Column:
    """Write timestamp ``ts`` as wall-clock text in ``zone`` with a date-time pattern.

    ``pattern`` may be a literal string or a column, so each row can carry its own.
    A null timestamp or pattern gives null. The result does not depend on the
    session time zone: the instant is shifted so that rendering it in the
    session zone shows the wall clock of ``zone``. Where the session zone skips
    that wall clock (the hour lost to daylight time), an error says so.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    pattern_col = F.lit(pattern) if isinstance(pattern, str) else pattern
    wall = F.from_utc_timestamp(ts_col, zone)
    shown = F.to_utc_timestamp(wall, F.current_timezone())
    skipped = F.from_utc_timestamp(shown, F.current_timezone()) != wall
    return F.when(skipped, F.raise_error(F.lit(SKIPPED_TIME))).otherwise(
        F.call_function("date_format", shown, pattern_col)
    )
