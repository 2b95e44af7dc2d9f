"""Stored interaction records: one first-touch record and an optional support record per anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.config import FLAG_USES, Rules
from replyscope.functions.markers import yes_no
from replyscope.operators.roles import flag_columns

INTERACTION_COLUMNS = (
    "user_tweet_id",
    "user_tweet_url",
    "user_tweet_date",
    "user_tweet_text",
    "support_tweet_id",
    "support_tweet_date",
    "support_tweet_text",
    "support_gos",
    "gos_type",
)
FIRST_TOUCH = "first_touch"
SUPPORT = "support"
UPSERT_KEY = ("user_tweet_id", "support_tweet_id", "gos_type")


def interaction_records(report: DataFrame, carried: tuple[str, ...] = ("gos_type",)) -> DataFrame:
    """Turn report rows with their ``post_key``, ``reply_id`` and ``gos_type`` into interaction records.

    ``carried`` names the columns that are taken over as they are.
    """
    return report.select(
        F.col("post_key").alias("user_tweet_id"),
        F.col("post_url").alias("user_tweet_url"),
        F.col("post_ts").alias("user_tweet_date"),
        F.col("post_text").alias("user_tweet_text"),
        F.col("reply_id").alias("support_tweet_id"),
        F.col("reply_ts").alias("support_tweet_date"),
        F.col("reply_text").alias("support_tweet_text"),
        F.col("gos").alias("support_gos"),
        *carried,
    )


def to_interactions(first_touch: DataFrame, first_support: DataFrame) -> DataFrame:
    """Turn report rows (with their ``post_key`` and ``reply_id``) into interaction records."""
    kinds = ((first_touch, FIRST_TOUCH), (first_support, SUPPORT))
    touch, support = (interaction_records(report.withColumn("gos_type", F.lit(kind))) for report, kind in kinds)
    return touch.unionByName(support)


def upsert_interactions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """New keys insert; existing keys keep their columns except the delay, which takes the incoming value.

    Keys present only in ``current`` stay. Applying the same incoming rows again changes nothing.
    """
    key = list(UPSERT_KEY)
    cur = current.select(*INTERACTION_COLUMNS)
    inc = incoming.select(*key, F.col("support_gos").alias("_inc_gos"), F.lit(True).alias("_inc"))
    updated = cur.join(inc, key, "left").select(
        *[
            (F.when(F.col("_inc"), F.col("_inc_gos")).otherwise(F.col("support_gos")).alias(c) if c == "support_gos" else F.col(c))
            for c in INTERACTION_COLUMNS
        ]
    )
    inserted = incoming.select(*INTERACTION_COLUMNS).join(cur.select(*key), key, "left_anti")
    return updated.unionByName(inserted)


def stored_interaction_lookup(interactions: DataFrame, reply_ids: DataFrame, rules: Rules) -> DataFrame:
    """Stored records whose reply is among ``reply_ids`` (both kinds), tagged again by the thread markers."""
    ids = reply_ids.select(F.col("id").alias("support_tweet_id")).where(F.col("support_tweet_id").isNotNull())
    found = interactions.join(ids, "support_tweet_id", "left_semi")
    flags = flag_columns(rules, "support_tweet_text")
    return found.select(*INTERACTION_COLUMNS, *[yes_no(flags[u]).alias(u) for u in FLAG_USES])
