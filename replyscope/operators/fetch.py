"""Fetch bookkeeping: which referenced messages are stored, dead or still missing.

The library has no network client. Missing ids become a worklist for an outside
fetcher, and its attempt log decides per id whether to store, retry or tombstone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.operators.chains import END_MISSING, known_ids
from replyscope.operators.places import numbered

# Error codes of message lookups by outcome (null means success).
RETRY_CODES = (88, 130)  # rate limit, over capacity
TOMBSTONE_CODES = (34, 144, 179, 63)  # not found, no such status, protected, suspended

# Lookup quota: 180 calls per 15 minutes with one credential set, i.e. 720 per hour.
LOOKUPS_PER_HOUR = 720.0
QUOTA_LOOKUPS = 180
QUOTA_SECONDS = 900


def fetch_worklist(seeds: DataFrame, store: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Every referenced id (export ids and stored parents) labelled ``stored``, ``dead`` or ``missing``."""
    ids = (
        seeds.select(F.col("message_id").alias("id"))
        .unionByName(store.select(F.col("in_reply_to_status_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    known = known_ids(store, tombstones)
    labelled = ids.join(known, "id", "left")
    status = (
        F.when(F.coalesce(F.col("stored"), F.lit(False)), F.lit("stored"))
        .when(F.coalesce(F.col("dead"), F.lit(False)), F.lit("dead"))
        .otherwise(F.lit("missing"))
    )
    return labelled.select("id", status.alias("status"))


def fetch_triage(fetch_log: DataFrame) -> DataFrame:
    """Per id, the action its latest attempt calls for: store, retry, tombstone or unknown."""
    last = fetch_log.groupBy("id").agg(
        F.max("seq").alias("last_seq"), F.max_by("error_code", F.col("seq")).alias("error_code")
    )
    code = F.col("error_code")
    action = (
        F.when(code.isNull(), F.lit("store"))
        .when(code.isin(*RETRY_CODES), F.lit("retry"))
        .when(code.isin(*TOMBSTONE_CODES), F.lit("tombstone"))
        .otherwise(F.lit("unknown"))
    )
    return last.select("id", "last_seq", F.col("error_code").cast("int").alias("error_code"), action.alias("action"))


def merge_tombstones(tombstones: DataFrame, triage: DataFrame) -> DataFrame:
    """Add ids whose latest attempt says dead; ids already present are not repeated."""
    dead = triage.where(F.col("action") == F.lit("tombstone")).select("id")
    return tombstones.select("id").unionByName(dead).where(F.col("id").isNotNull()).distinct()


def fetch_backlog(worklist: DataFrame) -> DataFrame:
    """Missing ids and the hours needed to fetch them under the lookup quota."""
    return worklist.agg(F.count_if(F.col("status") == F.lit("missing")).alias("n_missing")).select(
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.col("n_missing") / F.lit(LOOKUPS_PER_HOUR)).cast("double").alias("hours"),
    )


def held_up_seeds(seeds: DataFrame, export: DataFrame, tops: DataFrame, store: DataFrame) -> DataFrame:
    """``(id, n_seeds)``: per unstored message, the distinct seeds whose thread can't be read without it.

    These are the seeds whose chain ends at a reply to it (``tops`` is the result of
    ``chains.conversation_roots``), and the message itself if the export lists it as a seed.
    """
    ends = seeds.select(F.col("seed_id").alias("id")).distinct().join(tops.where(F.col("top_end") == F.lit(END_MISSING)), "id")
    # Counted per top first: one broken conversation can hold a large part of all seeds.
    per_top = ends.groupBy("top_id").agg(F.count("*").alias("n")).withColumnRenamed("top_id", "id")
    below = per_top.join(store.select("id", "in_reply_to_status_id"), "id").select(F.col("in_reply_to_status_id").alias("id"), "n")
    listed = export.where(F.col("is_seed") & F.col("message_id").isNotNull()).select(F.col("message_id").alias("id")).distinct()
    own = listed.join(store.select("id"), "id", "left_anti").select("id", F.lit(1).cast("long").alias("n"))
    return below.unionByName(own).groupBy("id").agg(F.sum("n").alias("n_seeds"))


def fetch_schedule(
    worklist: DataFrame,
    triage: DataFrame,
    held_up: DataFrame,
    run_time: datetime,
    lookups: int = QUOTA_LOOKUPS,
    seconds: int = QUOTA_SECONDS,
) -> DataFrame:
    """When to look up each missing message: ``(id, n_seeds, place, fetch_at)``.

    Messages that hold up more seeds come first, then smaller ids. ``lookups`` of them can be
    fetched every ``seconds``, beginning at ``run_time``. Ids whose latest lookup said dead are
    left out; those that hold up no seed come last.
    """
    dead = triage.where(F.col("action") == F.lit("tombstone")).select("id")
    missing = worklist.where(F.col("status") == F.lit("missing")).select("id").join(dead, "id", "left_anti")
    wanted = missing.join(held_up, "id", "left").select("id", F.coalesce("n_seeds", F.lit(0)).cast("long").alias("n_seeds"))
    window = F.floor((F.col("place") - 1) / F.lit(lookups))
    at = F.timestamp_seconds(F.lit(int(run_time.timestamp())) + window * F.lit(seconds))
    return numbered(wanted, F.desc("n_seeds"), F.asc("id")).withColumn("fetch_at", at)
