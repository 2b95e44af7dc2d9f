"""Word surges on messages made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from replyscope.operators.surges import word_surges

DAY = datetime(2024, 2, 1, 12)


def test_surge_counts_customers_not_messages(spark):
    rows = [("thread", f"c{i}", DAY, "Router DOWN down") for i in range(6)]
    rows += [("thread", "busy", DAY, "bill bill") for _ in range(50)]
    # "down" was used by 14 customers in the 28 days before, and once too early to count.
    rows += [("thread", f"d{i}", DAY - timedelta(days=1 + 2 * i), "down") for i in range(14)]
    rows += [("thread", "e", DAY - timedelta(days=29), "down"), ("wall", "c1", DAY, "router")]
    rows += [("thread", None, DAY, "router"), ("thread", "x", None, "router"), ("thread", "x", DAY, None), ("thread", "x", DAY, "@router")]
    messages = spark.createDataFrame(rows, "channel string, customer string, at timestamp, text string")
    got = {r.word: r for r in word_surges(messages, DAY.date(), DAY.date()).collect()}
    assert got.keys() == {"router", "down"}
    assert (got["router"].n_customers, got["router"].expected, got["router"].score) == (6, 0.0, 6.0)
    assert (got["down"].channel, got["down"].day, got["down"].expected) == ("thread", date(2024, 2, 1), 0.5)
    assert got["down"].score == pytest.approx(5.5 / sqrt(1.5))
