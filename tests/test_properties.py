"""Properties that hold for any input: partitioning does not change results, merges are idempotent,
every support anchor is a first-touch anchor, and the doubling walk agrees with a Python walk on
reply forests that hypothesis makes up for the test.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replyscope.operators import chains as chain_ops
from replyscope.operators import store as store_ops
from replyscope.operators import threads as thread_ops
from replyscope.plans import thread_jobs, wall_jobs
from replyscope.sources.tables import read_table

ROLES = ("customer", "support", "reply", "broadcast")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_reports_do_not_depend_on_partitioning(spark, sf0001):
    jobs = (thread_jobs.thread_first_touch, thread_jobs.thread_unanswered, wall_jobs.wall_first_support)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [_rows(job(spark, sf0001)) for job in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [_rows(job(spark, sf0001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_support_anchors_are_first_touch_anchors(spark, sf001):
    touch = {r[0]: r for r in thread_jobs.thread_first_touch(spark, sf001).select("post_id", "post_ts").collect()}
    support = thread_jobs.thread_first_support(spark, sf001).select("post_id", "post_ts").collect()
    assert support
    for r in support:
        assert touch[r[0]] == r


def test_store_upsert_is_idempotent(spark, sf0001):
    raw = read_table(spark, sf0001, "thread_messages")
    # Batches arrive in seq order: the earlier state holds every copy up to the median seq.
    middle = raw.select(F.percentile_approx("seq", 0.5)).first()[0]
    earlier = raw.where(F.col("seq") <= F.lit(middle))
    once = store_ops.upsert_messages(store_ops.message_store(earlier), raw)
    twice = store_ops.upsert_messages(once.checkpoint(), raw)
    assert _rows(once) == _rows(twice)
    assert _rows(once) == _rows(store_ops.message_store(raw))


def _python_roles(parent, role, seed):
    chain = [seed]
    while parent[chain[-1]] is not None and parent[chain[-1]] in parent:
        chain.append(parent[chain[-1]])
    anchor = touch = support = None
    for hop, m in enumerate(chain):
        if role[m] in ("support", "reply"):
            touch = m
        if role[m] == "support":
            support = m
        if hop > 0 and role[m] == "customer" and role[chain[hop - 1]] != "customer":
            anchor = m
    end = "root" if parent[chain[-1]] is None else "missing"
    return (seed, anchor, touch, support, end)


@st.composite
def forests(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    parent, role = {}, {}
    for i in range(1, n + 1):
        # Parents are older messages, an absent one (beyond n), or none.
        parent[i] = draw(st.one_of(st.none(), st.integers(min_value=1, max_value=n + 3).filter(lambda p: p < i or p > n)))
        role[i] = draw(st.sampled_from(ROLES))
    seeds = draw(st.lists(st.sampled_from(sorted(parent)), unique=True, min_size=1))
    return parent, role, seeds


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(forests())
def test_walk_equals_python_walk_on_any_forest(spark, forest):
    parent, role, seeds = forest
    store = spark.createDataFrame(
        [(i, parent[i], role[i]) for i in parent], "id bigint, in_reply_to_status_id bigint, kind string"
    )
    tombstones = spark.createDataFrame([], "id bigint")
    links = chain_ops.parent_links(store, tombstones, F.col("kind"))
    seed_df = spark.createDataFrame([(s, n) for n, s in enumerate(seeds)], "seed_id bigint, seed_ord bigint")
    walked, jumps = chain_ops.walk_up(links)
    got = {
        tuple(r) for r in thread_ops.roles_from_walk(walked, seed_df)
        .select("seed_id", "anchor_id", "touch_id", "support_id", "chain_end").collect()
    }
    assert got == {_python_roles(parent, role, s) for s in seeds}
    members = {r[0] for r in chain_ops.chain_members(seed_df, jumps).collect()}
    want = set()
    for s in seeds:
        m = s
        while m is not None and m in parent:
            want.add(m)
            m = parent[m]
    assert members == want
