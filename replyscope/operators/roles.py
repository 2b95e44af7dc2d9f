"""Message roles and signature tags of the thread channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replyscope.config import FLAG_USES, SUPPORT_USE, Rules
from replyscope.functions.markers import contains_any

THREAD = "thread"


def is_brand_author(rules: Rules, user_id: str = "user_id") -> Column:
    ids = list(rules.thread_brand_ids)
    if not ids:
        return F.lit(False)
    return F.coalesce(F.col(user_id).isin(*ids), F.lit(False))


def role_column(rules: Rules, text: str = "text", user_id: str = "user_id", parent: str = "in_reply_to_status_id") -> Column:
    """First match wins: customer (not a brand author), support (has a support marker), reply (has a parent), broadcast."""
    support = contains_any(text, rules.patterns(THREAD, SUPPORT_USE))
    return (
        F.when(~is_brand_author(rules, user_id), F.lit("customer"))
        .when(support, F.lit("support"))
        .when(F.col(parent).isNotNull(), F.lit("reply"))
        .otherwise(F.lit("broadcast"))
    )


def message_roles(store: DataFrame, rules: Rules) -> DataFrame:
    """Classify every stored message as customer, support, reply or broadcast."""
    role = role_column(rules)
    return store.select(
        "id",
        "user_id",
        role.alias("role"),
        (role != F.lit("customer")).alias("is_brand"),
    )


def flag_columns(rules: Rules, text: str, channel: str = THREAD) -> dict[str, Column]:
    """One boolean per report flag (agent_a, agent_b, escalated, care_team) from the channel's markers."""
    return {use: contains_any(text, rules.patterns(channel, use)) for use in FLAG_USES}


def reply_tags(store: DataFrame, rules: Rules) -> DataFrame:
    """Signature flags of every stored brand message."""
    msgs = store.where(is_brand_author(rules))
    flags = flag_columns(rules, "text")
    return msgs.select(
        "id",
        contains_any("text", rules.patterns(THREAD, SUPPORT_USE)).alias("is_support"),
        *[flags[u].alias(u) for u in FLAG_USES],
    )


def brand_reply_mix(roles: DataFrame) -> DataFrame:
    """Per brand account: stored messages, and how many are support, reply and broadcast."""
    return (
        roles.where(F.col("is_brand"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.col("role") == "support").alias("n_support"),
            F.count_if(F.col("role") == "reply").alias("n_reply"),
            F.count_if(F.col("role") == "broadcast").alias("n_broadcast"),
        )
    )
