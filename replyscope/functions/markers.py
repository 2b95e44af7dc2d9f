"""Signature markers: literal substrings that attribute a reply to an agent, team or escalation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text, patterns: list[tuple[str, bool]]) -> Column:
    """True if ``text`` contains any ``(pattern, case_sensitive)`` as a literal substring.

    Case-insensitive patterns compare lower-cased text with the lower-cased pattern.
    A null text matches nothing and gives false, never null.
    """
    col = F.col(text) if isinstance(text, str) else text
    if not patterns:
        return F.lit(False)
    lowered = F.lower(col)
    tests = [
        (col.contains(F.lit(p)) if sensitive else lowered.contains(F.lit(p.lower())))
        for p, sensitive in patterns
    ]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def yes_no(flag: Column) -> Column:
    """Render a boolean flag the way reports show it."""
    return F.when(flag, F.lit("Y")).otherwise(F.lit("N"))
