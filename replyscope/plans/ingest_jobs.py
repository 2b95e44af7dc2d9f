"""Ingest, quality and fetch-bookkeeping jobs over the stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.operators import fetch as fetch_ops
from replyscope.operators.purge import purge_dead_content
from replyscope.plans.context import Tables, ThreadContext
from replyscope.plans.output import write_table
from replyscope.session import new_work_dir
from replyscope.sources import archive as archive_src


def archive_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed message rows from raw JSON archive lines; invalid lines are written to a quarantine table."""
    lines = Tables(spark, base).archive_lines
    messages, quarantine = archive_src.archive_ingest(lines)
    folder = out if out is not None else new_work_dir(spark, "ingest")
    write_table(quarantine, "archive_quarantine", folder)
    return write_table(messages, "archive_messages", folder)


def field_presence(spark: SparkSession, base: str) -> DataFrame:
    """How many archived JSON records carry each key, at message level and author level."""
    return archive_src.field_presence(Tables(spark, base).archive_lines)


def required_field_audit(spark: SparkSession, base: str) -> DataFrame:
    """Required message keys with how many records carry them; failing keys have ``ok`` false."""
    return archive_src.required_field_audit(Tables(spark, base).archive_lines)


def fetch_worklist(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Referenced ids labelled stored, dead or missing; the missing ones are written as a worklist."""
    ctx = ThreadContext(spark, base)
    labelled = write_table(fetch_ops.fetch_worklist(ctx.export, ctx.stored("in_reply_to_status_id"), ctx.tombstones), "fetch_status", out)
    write_table(labelled.where("status = 'missing'").select("id"), "fetch_worklist", out)
    return labelled


def fetch_triage(spark: SparkSession, base: str) -> DataFrame:
    """Per looked-up id, the action its latest fetch attempt calls for: store, retry, tombstone or unknown."""
    return fetch_ops.fetch_triage(Tables(spark, base).fetch_log)


def tombstone_merge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Tombstones plus ids whose latest fetch says dead, written as a new version of the tombstone table."""
    t = Tables(spark, base)
    merged = fetch_ops.merge_tombstones(t.tombstones, fetch_ops.fetch_triage(t.fetch_log))
    return write_table(merged, "tombstones", out)


def fetch_backlog_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Missing messages and the hours needed to fetch them all under the lookup quota."""
    ctx = ThreadContext(spark, base)
    return fetch_ops.fetch_backlog(fetch_ops.fetch_worklist(ctx.export, ctx.stored("in_reply_to_status_id"), ctx.tombstones))


def fetch_schedule(
    spark: SparkSession, base: str, out: str | None = None, run_time: datetime = datetime(2024, 4, 1, tzinfo=UTC)
) -> DataFrame:
    """Lookups of missing messages planned under the quota, those that hold up most reply threads first; written for the fetcher."""
    ctx = ThreadContext(spark, base)
    worklist = fetch_ops.fetch_worklist(ctx.export, ctx.store, ctx.tombstones)
    held_up = fetch_ops.held_up_seeds(ctx.seeds, ctx.export, ctx.bare_walk[0], ctx.store)
    plan = fetch_ops.fetch_schedule(worklist, fetch_ops.fetch_triage(ctx.table("fetch_log")), held_up, run_time)
    return write_table(plan, "fetch_schedule", out)


def dead_content_purge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Delete every record of dead messages from the raw tables and return the log of what was deleted.

    Writes new versions of the three tables without these records, the log (``purge_log``), and the
    records whose message can't be told (``purge_unreadable``). The tables under ``base`` stay as they are.
    """
    t = Tables(spark, base)
    dead = fetch_ops.merge_tombstones(t.tombstones, fetch_ops.fetch_triage(t.fetch_log))
    folder = out if out is not None else new_work_dir(spark, "purge")
    log = unreadable = None
    for name, part in purge_dead_content(t.thread_messages, t.archive_lines, t.listening_export, dead).items():
        write_table(part.kept, name, folder)
        gone = part.deleted.select(F.lit(name).alias("source"), "record_no", "id", "n_rows")
        unknown = part.unreadable.select(F.lit(name).alias("source"), "record_no")
        log = gone if log is None else log.unionByName(gone)
        unreadable = unknown if unreadable is None else unreadable.unionByName(unknown)
    write_table(unreadable, "purge_unreadable", folder)
    return write_table(log, "purge_log", folder)
