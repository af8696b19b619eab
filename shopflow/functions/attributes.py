"""Attribute helpers: stored-text normalization and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_text(c: Column | str) -> Column:
    """Attribute as stored in a keyed table: its text, with null written as ``""``.

    Non-null text passes unchanged: no trimming, case or Unicode change.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def composite_key(*cols: Column | str, sep: str = ":") -> Column:
    """Display label joining values with ``sep``; a null is written as the text ``null``.

    Labels are ambiguous by design (``a:b``+``c`` equals ``a``+``b:c``), so group on
    the columns themselves and use the label only for display.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("null")) for c in cols]
    return F.concat_ws(sep, *parts)
