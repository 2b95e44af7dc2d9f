"""Response delays ("gauge of service") between a customer message and a reply."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def response_hours(start, end) -> Column:
    """Signed delay in hours, written to one decimal the way the binary double rounds.

    ``format_number`` rounds the exact binary value half-to-even (180 s -> 0.1,
    540 s -> 0.1, 900 s -> 0.2, 2700 s -> 0.8); ``round`` would round the decimal
    text instead. Null if either time is null.
    """
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    text = F.format_number(seconds.cast("double") / F.lit(3600.0), 1)
    return F.regexp_replace(text, ",", "").cast("double")


def whole_hours(start, end) -> Column:
    """Signed delay in whole hours, truncated toward zero (7199 s -> 1, -7199 s -> -1)."""
    return F.timestamp_diff("HOUR", _col(start), _col(end)).cast("long")
