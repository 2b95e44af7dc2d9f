"""Report sinks round-trip exactly, and plans keep work on the JVM with filters at the scan."""

from __future__ import annotations

import glob
import os
import tempfile

from replyscope.config import load_rules
from replyscope.operators import wall as wall_ops
from replyscope.plans.context import Tables, ThreadContext


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _wall(spark, base):
    t = Tables(spark, base)
    return t, load_rules(t.brand_accounts, t.marker_rules)


def test_wall_filters_reach_the_scan(spark, sf0001):
    t, rules = _wall(spark, sf0001)
    plan = _plan(wall_ops.wall_unanswered(t.wall_posts, t.wall_comments, rules))
    assert "EqualTo(page_id," in plan
    assert "IsNotNull(parent_post_id)" in plan


def test_reports_use_no_python(spark, sf0001):
    t, rules = _wall(spark, sf0001)
    ctx = ThreadContext(spark, sf0001)
    for df in (ctx.first_touch(), ctx.unanswered(), wall_ops.wall_first_support(t.wall_posts, t.wall_comments, rules)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bucket_count_grows_with_the_data(spark):
    from replyscope.session import bucket_count

    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = spark.range(1000)
    big = spark.range(10_000_000)
    assert bucket_count(small) == floor
    assert bucket_count(big, target_bytes=1 << 20) > floor
    assert bucket_count(big, target_bytes=1 << 20) > bucket_count(big, target_bytes=1 << 22)
