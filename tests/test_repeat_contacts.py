"""Repeat contacts against a plain Python count, on posts the tests make up.

The hand-built rows cover the edges: a post exactly 7 days after another (a
repeat), one a second later (not), ties at a customer's first timestamp of a
day, repeated rows of one post, posts with no customer or no time, and one
customer holding most of the posts.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from replyscope.operators import summaries as summary_ops

SCHEMA = "channel string, post_id string, customer string, post_ts timestamp"
WEEK = timedelta(days=7)


def _python_counts(rows):
    posts = {}
    for channel, post_id, customer, ts in rows:
        key = (channel, post_id)
        old = posts.get(key)
        if old is None:
            posts[key] = (customer, ts)
        else:
            posts[key] = (
                min((c for c in (old[0], customer) if c is not None), default=None),
                min((t for t in (old[1], ts) if t is not None), default=None),
            )
    out = defaultdict(lambda: [0, set(), 0, set()])
    for (channel, _), (customer, ts) in posts.items():
        day = ts.date() if ts is not None else None
        cell = out[(channel, day)]
        cell[0] += 1
        if customer is None or ts is None:
            continue
        cell[1].add(customer)
        repeat = any(
            ch == channel and c == customer and t is not None and ts - WEEK <= t < ts
            for (ch, _), (c, t) in posts.items()
        )
        if repeat:
            cell[2] += 1
            cell[3].add(customer)
    return {
        key: (n, len(customers), n_repeat, len(repeaters), n_repeat / n)
        for key, (n, customers, n_repeat, repeaters) in out.items()
    }


def _spark_counts(spark, rows):
    df = summary_ops.repeat_contacts(spark.createDataFrame(rows, SCHEMA))
    return {
        (r.channel, r.post_day): (r.n_contacts, r.n_customers, r.n_repeat, r.n_repeat_customers, r.repeat_share)
        for r in df.collect()
    }


def test_hand_built_edges(spark):
    t0 = datetime(2024, 3, 1, 9, 0, 0)
    rows = [
        ("thread", "a1", "alice", t0),
        ("thread", "a2", "alice", t0 + WEEK),  # exactly 7 days later: a repeat
        ("thread", "b1", "bob", t0),
        ("thread", "b2", "bob", t0 + WEEK + timedelta(seconds=1)),  # a second too late
        ("thread", "c1", "carol", t0),
        ("thread", "c2", "carol", t0),  # same time as c1: neither is earlier
        ("thread", "c3", "carol", t0 + timedelta(hours=3)),
        ("thread", "c3", "carol", t0 + timedelta(hours=3)),  # a repeated row of one post
        ("thread", "d1", None, t0),
        ("thread", "d2", None, t0 + timedelta(hours=1)),  # no customer: never a repeat
        ("thread", "e1", "erin", None),
        ("thread", "e2", "erin", t0 + timedelta(days=1)),  # an undated post makes no repeat
        ("wall", "a9", "alice", t0 + timedelta(days=1)),  # other channel: not a repeat of a1
        ("thread", "f1", "frank", datetime(2024, 3, 1, 23, 59, 59)),
        ("thread", "f2", "frank", datetime(2024, 3, 8, 23, 59, 59)),  # day d-7, exactly 7 days
        ("thread", "f3", "frank", datetime(2024, 3, 16, 0, 0, 0)),  # day d-8 is too far
    ]
    got = _spark_counts(spark, rows)
    assert got == _python_counts(rows)
    day0 = t0.date()
    assert got[("thread", day0)][2] == 1  # only c3 repeats on the first day
    assert got[("thread", (t0 + WEEK).date())][2] == 2  # a2 and f2


def test_hot_customer_over_many_days(spark):
    t0 = datetime(2024, 1, 1)
    rows = [("thread", f"h{i}", "hot", t0 + timedelta(hours=5 * i)) for i in range(600)]
    rows += [("thread", f"s{i}", f"cold{i}", t0 + timedelta(days=i % 40)) for i in range(200)]
    rows += [("wall", f"w{i}", "hot", t0 + timedelta(days=9 * i)) for i in range(20)]
    assert _spark_counts(spark, rows) == _python_counts(rows)


@st.composite
def post_sets(draw):
    n = draw(st.integers(1, 40))
    base = datetime(2024, 5, 1)
    rows = []
    for i in range(n):
        channel = draw(st.sampled_from(("thread", "wall")))
        customer = draw(st.one_of(st.none(), st.sampled_from(("u1", "u2", "u3"))))
        hours = draw(st.one_of(st.none(), st.integers(0, 24 * 30)))
        ts = base + timedelta(hours=hours) if hours is not None else None
        rows.append((channel, f"p{draw(st.integers(0, n))}", customer, ts))
    return rows


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(post_sets())
def test_equals_python_count_on_any_posts(spark, rows):
    assert _spark_counts(spark, rows) == _python_counts(rows)


def test_does_not_depend_on_partitioning(spark):
    t0 = datetime(2024, 2, 1)
    rows = [("thread", f"h{i}", "hot", t0 + timedelta(hours=7 * i)) for i in range(300)]
    rows += [("wall", f"w{i}", f"c{i % 13}", t0 + timedelta(hours=31 * i)) for i in range(120)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _spark_counts(spark, rows)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _spark_counts(spark, rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many == _python_counts(rows)
