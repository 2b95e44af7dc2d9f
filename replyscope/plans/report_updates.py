"""Keeping all seven reports current: each run adds what arrived and tells what changed in the reports.

The folder of a series of runs holds the stored tables and the reports, each with one version
per run. A run starts from what its predecessor stored and is valid once its number is written to
``runs``, the last table. One that breaks off leaves the earlier reports as they are, and the next
run takes its number and replaces what it left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import Rules
from replyscope.operators import store as store_ops
from replyscope.plans.context import ThreadContext
from replyscope.plans.publish_jobs import PACK_REPORTS, all_reports
from replyscope.sources.sinks import committed_versions, version_path, write_version


def _with_arrivals(arrived: DataFrame, key: str, table_dir: str, run: int) -> DataFrame:
    """Store the arrived rows whose ``key`` is new, beside those of earlier runs, and return all of them."""
    spark = arrived.sparkSession
    parts = [version_path(table_dir, r) for r in range(run)]
    new = arrived
    if parts:
        known = spark.read.schema(arrived.schema).parquet(*parts).select(key).distinct()
        new = arrived.join(known, key, "left_anti").select(*arrived.columns)
    return spark.read.schema(arrived.schema).parquet(*parts, write_version(new, table_dir, run))


def update_reports(
    spark: SparkSession,
    folder: str,
    rules: Rules,
    listening_export: DataFrame,
    thread_messages: DataFrame,
    tombstones: DataFrame,
    wall_posts: DataFrame,
    wall_comments: DataFrame,
) -> int:
    """Add newly arrived rows to the stored tables, write all reports anew, and return the run's number.

    The last four inputs need only hold what arrived since the last run; rows that are already
    stored change nothing. The export and the rules are given whole. The stored tables and the
    reports of earlier runs are kept.
    """
    done = committed_versions(spark, f"{folder}/runs")
    run = done[-1] + 1 if done else 0

    if run:
        current = spark.read.parquet(version_path(f"{folder}/message_store", run - 1))
        store = store_ops.upsert_messages(current, thread_messages)
    else:
        store = store_ops.message_store(thread_messages)
    store = spark.read.schema(store.schema).parquet(write_version(store, f"{folder}/message_store", run))
    dead = tombstones.select("id").where(F.col("id").isNotNull()).distinct()
    ctx = ThreadContext(
        spark, store=store, rules=rules, listening_export=listening_export,
        tombstones=_with_arrivals(dead, "id", f"{folder}/tombstones", run),
    )
    posts = _with_arrivals(wall_posts, "post_id", f"{folder}/wall_posts", run)
    comments = _with_arrivals(wall_comments, "comment_id", f"{folder}/wall_comments", run)
    for name, (report, _, columns) in all_reports(ctx, posts, comments).items():
        write_version(report.select(*columns) if columns else report, f"{folder}/{name}", run)
    ran = spark.range(1).select(F.lit(run).alias("run"), F.lit(rules.run_time).alias("run_time"))
    write_version(ran, f"{folder}/runs", run)
    return run


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(post_id, change, old_gos, new_gos)`` for each post whose report row differs; nulls equal nulls."""

    def rows(report: DataFrame, side: str) -> DataFrame:
        gos = F.col("gos").cast("double") if "gos" in report.columns else F.lit(None).cast("double")
        return report.select("post_id", F.struct(*after.columns).alias(side), gos.alias(f"{side}_gos"))

    both = rows(before, "old").join(rows(after, "new"), "post_id", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("post_id", change.alias("change"), "old_gos", "new_gos")


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row that the last run added, removed or changed; after a first run, all rows are added."""
    run = committed_versions(spark, f"{folder}/runs")[-1]
    changes = []
    for _, name in PACK_REPORTS:
        after = spark.read.parquet(version_path(f"{folder}/{name}", run))
        before = spark.read.schema(after.schema).parquet(version_path(f"{folder}/{name}", run - 1)) if run else after.limit(0)
        changes.append(changed_rows(before, after).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, changes)
