"""Thread-channel reports: anchors, first touch, first support, unanswered and exchanges.

A brand message listed in the export is a *seed*. Its chain (see ``chains``) is
reduced to three messages of interest; the chain is walked from the seed upward
and the farthest match wins, so times play no part in the choice:

* anchor: the farthest customer message whose child on the chain is a brand
  message, that is the last message of the oldest customer run;
* touch: the farthest support or reply message;
* support: the farthest support message, even a root.

All reductions are ``groupBy`` aggregations with ``max_by``/``min_by``, which
combine partially before the shuffle, so a key with very many rows (one customer
message answered by thousands of seeds) is never gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replyscope.config import FLAG_USES, Rules
from replyscope.functions.hours import response_hours
from replyscope.functions.links import message_url
from replyscope.functions.markers import yes_no
from replyscope.operators.chains import END_STOP, cut_links, walk_up
from replyscope.operators.roles import flag_columns, is_brand_author
from replyscope.session import materialize

REPORT4 = ("post_id", "post_url", "post_ts", "post_text")
REPORT12 = REPORT4 + ("post_day", "reply_ts", "reply_text", "gos") + FLAG_USES


def stored_seeds(seeds: DataFrame, store: DataFrame) -> DataFrame:
    """Brand seeds that are stored, one row per message with its first export position."""
    return (
        seeds.where(F.col("is_seed") & F.col("message_id").isNotNull())
        .groupBy(F.col("message_id").alias("seed_id"))
        .agg(F.min("seed_ord").alias("seed_ord"))
        .join(store.select(F.col("id").alias("seed_id")), "seed_id", "left_semi")
    )


def thread_roles(chains: DataFrame, seeds: DataFrame, anchor: str = "nearest") -> DataFrame:
    """Reduce each seed's chain to ``(seed_id, seed_ord, anchor_id, touch_id, support_id, chain_end)``.

    ``chains`` carries each message's ``role`` and ``answers`` (see
    ``parent_links``). ``anchor='nearest'`` is the last message of the oldest
    customer run; ``anchor='earliest'`` is the farthest customer message on the
    chain, kept only where a nearest anchor exists.
    """
    answered = F.col("answers").isNotNull()
    aggs = [
        F.max_by(F.col("answers"), F.when(answered, F.col("hop"))).alias("anchor_id"),
        F.max_by("id", F.when(F.col("role").isin("support", "reply"), F.col("hop"))).alias("touch_id"),
        F.max_by("id", F.when(F.col("role") == F.lit("support"), F.col("hop"))).alias("support_id"),
        F.first("chain_end").alias("chain_end"),
    ]
    if anchor == "earliest":
        aggs.append(F.max_by("id", F.when(F.col("role") == F.lit("customer"), F.col("hop"))).alias("far_customer"))
    reduced = chains.groupBy("seed_id").agg(*aggs)
    if anchor == "earliest":
        reduced = reduced.withColumn(
            "anchor_id", F.when(F.col("anchor_id").isNotNull(), F.col("far_customer"))
        ).drop("far_customer")
    elif anchor != "nearest":
        raise ValueError(f"unknown anchor rule {anchor!r}")
    return reduced.join(seeds.select("seed_id", "seed_ord"), "seed_id", "inner").select(
        "seed_id", "seed_ord", "anchor_id", "touch_id", "support_id", "chain_end"
    )


def roles_from_walk(walked: DataFrame, seeds: DataFrame, anchor: str = "nearest") -> DataFrame:
    """``thread_roles`` read off ``walk_up``'s per-message reductions: one lookup per seed, no chain rows.

    Gives the same rows as ``thread_roles`` over the seeds' chains.
    """
    if anchor == "nearest":
        anchor_id = F.col("anchor_id")
    elif anchor == "earliest":
        anchor_id = F.when(F.col("anchor_id").isNotNull(), F.col("far_customer"))
    else:
        raise ValueError(f"unknown anchor rule {anchor!r}")
    reduced = walked.select(
        F.col("id").alias("seed_id"),
        anchor_id.alias("anchor_id"),
        "touch_id",
        "support_id",
        F.col("top_end").alias("chain_end"),
    )
    return seeds.select("seed_id", "seed_ord").join(reduced, "seed_id", "inner").select(
        "seed_id", "seed_ord", "anchor_id", "touch_id", "support_id", "chain_end"
    )


def first_seed_per_anchor(roles: DataFrame) -> DataFrame:
    """For each anchor keep the seed listed first in the export."""
    kept = (
        roles.where(F.col("anchor_id").isNotNull())
        .groupBy("anchor_id")
        .agg(
            F.min_by(
                F.struct("seed_id", "seed_ord", "touch_id", "support_id", "chain_end"), F.col("seed_ord")
            ).alias("k")
        )
    )
    return kept.select("anchor_id", "k.*")


def fastest_touch_per_anchor(roles: DataFrame, store: DataFrame) -> DataFrame:
    """For each anchor the touch with the earliest time over all seeds (null times last, then smaller id)."""
    touches = roles.where(F.col("anchor_id").isNotNull() & F.col("touch_id").isNotNull()).join(
        store.select(F.col("id").alias("touch_id"), F.col("created_ts").alias("touch_ts")), "touch_id", "inner"
    )
    order = F.struct(F.col("touch_ts").isNull(), F.col("touch_ts"), F.col("touch_id"))
    return touches.groupBy("anchor_id").agg(
        F.min_by(F.struct("touch_id", "seed_ord", "chain_end"), order).alias("k")
    ).select("anchor_id", "k.*")


def thread_report(pairs: DataFrame, store: DataFrame, rules: Rules, keep: tuple[str, ...] = ()) -> DataFrame:
    """Render ``(post_key, reply_id)`` pairs as the 12-column report; ``keep`` names extra columns to carry.

    Posts are customers' messages and replies the brand's, so each text is looked at for one of them only.
    One reply may answer very many posts. The replies asked for are looked up once each and
    stored, so that both sides of the last join are shuffled and adaptive execution can split it.
    """
    by_brand = is_brand_author(rules)
    post = store.where(~by_brand).select(
        F.col("id").alias("post_key"),
        F.col("user_id").alias("_post_user"),
        F.col("created_ts").alias("post_ts"),
        F.col("text").alias("post_text"),
    )
    reply = store.where(by_brand).select(
        F.col("id").alias("reply_id"), F.col("created_ts").alias("reply_ts"), F.col("text").alias("reply_text")
    )
    replies = materialize(reply.join(pairs.select("reply_id").distinct(), "reply_id", "left_semi"))
    joined = pairs.select("post_key", "reply_id", *keep).join(post, "post_key", "inner").join(replies, "reply_id", "left")
    flags = flag_columns(rules, "reply_text")
    return joined.select(
        F.col("post_key").cast("string").alias("post_id"),
        message_url(F.col("_post_user"), F.col("post_key")).alias("post_url"),
        "post_ts",
        "post_text",
        F.to_date("post_ts").alias("post_day"),
        "reply_ts",
        "reply_text",
        response_hours("post_ts", "reply_ts").alias("gos"),
        *[yes_no(flags[u]).alias(u) for u in FLAG_USES],
        "post_key",
        "reply_id",
        *keep,
    )


def response_times(walked: DataFrame, store: DataFrame) -> DataFrame:
    """Hours from each walked message's anchor to its touch and to its support message, if it has the first two."""
    found = walked.where(F.col("anchor_id").isNotNull() & F.col("touch_id").isNotNull())
    for use in ("anchor", "touch", "support"):
        times = store.select(F.col("id").alias(f"{use}_id"), F.col("created_ts").alias(f"{use}_ts"))
        found = found.join(times, f"{use}_id", "left")
    return found.select(
        F.col("id").alias("message_id"),
        "anchor_id",
        "touch_id",
        "support_id",
        response_hours("anchor_ts", "touch_ts").alias("gos"),
        response_hours("anchor_ts", "support_ts").alias("support_gos"),
    )


def first_touch_pairs(kept: DataFrame) -> DataFrame:
    """Anchor and first-touch reply of every kept seed that has a touch."""
    return kept.where(F.col("touch_id").isNotNull()).select(
        F.col("anchor_id").alias("post_key"), F.col("touch_id").alias("reply_id"), "seed_ord", "chain_end"
    )


def first_support_pairs(kept: DataFrame) -> DataFrame:
    """Anchor and first support reply of every kept seed that has both a touch and a support reply."""
    return kept.where(F.col("touch_id").isNotNull() & F.col("support_id").isNotNull()).select(
        F.col("anchor_id").alias("post_key"), F.col("support_id").alias("reply_id"), "seed_ord", "chain_end"
    )


def unanswered_messages(seeds: DataFrame, on_chain: DataFrame, store: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Exported customer messages that are stored, not dead, and on no seed's chain.

    ``on_chain`` lists the ids on any seed's chain: ``chain_members``, or the
    ``id`` column of chain rows.
    """
    listed = (
        seeds.where(~F.col("is_seed") & F.col("message_id").isNotNull())
        .groupBy(F.col("message_id").alias("id"))
        .agg(F.min("seed_ord").alias("seed_ord"))
    )
    on_chain = on_chain.select("id").distinct()
    kept = (
        listed.join(tombstones.select("id").distinct(), "id", "left_anti")
        .join(on_chain, "id", "left_anti")
        .join(store.select("id", "user_id", "created_ts", "text"), "id", "inner")
    )
    return kept.select(
        F.col("id").cast("string").alias("post_id"),
        message_url(F.col("user_id"), F.col("id")).alias("post_url"),
        F.col("created_ts").alias("post_ts"),
        F.col("text").alias("post_text"),
        "seed_ord",
    )


def exchange_pairs(seeds: DataFrame, store: DataFrame, roles: DataFrame) -> DataFrame:
    """Each stored customer message that a seed answers directly, with its earliest answering seed."""
    answers = seeds.join(
        store.select(
            F.col("id").alias("seed_id"),
            F.col("in_reply_to_status_id").alias("post_key"),
            F.col("created_ts").alias("seed_ts"),
        ),
        "seed_id",
        "inner",
    )
    # Reduced before the parents are looked up: a message with very many answers joins as one row.
    order = F.struct(F.col("seed_ts").isNull(), F.col("seed_ts"), F.col("seed_id"))
    earliest = (
        answers.where(F.col("post_key").isNotNull())
        .groupBy("post_key")
        .agg(F.min_by(F.struct("seed_id", "seed_ord"), order).alias("k"))
        .select("post_key", F.col("k.seed_id").alias("reply_id"), F.col("k.seed_ord").alias("seed_ord"))
    )
    customers = roles.where(F.col("role") == F.lit("customer")).select(F.col("id").alias("post_key"))
    return earliest.join(customers, "post_key", "left_semi")


def customer_run_heads(chains: DataFrame) -> DataFrame:
    """Customer chain rows, marking the one nearest the seed in each run of consecutive customer messages.

    ``chains`` carries each message's ``role``; runs are judged per seed.
    """
    is_brand = F.col("role") != F.lit("customer")
    prev_brand = F.lag(is_brand).over(Window.partitionBy("seed_id").orderBy("hop"))
    marked = chains.withColumn("is_run_head", (F.col("hop") == F.lit(0)) | F.coalesce(prev_brand, F.lit(False)))
    return marked.where(~is_brand).select("seed_id", "hop", "id", "is_run_head")


def lookup_mode_first_touch(
    links: DataFrame, seeds: DataFrame, stored: DataFrame, store: DataFrame, rules: Rules
) -> DataFrame:
    """First touch when every walk stops at the first chain message that already holds a stored result.

    ``links`` come from ``parent_links`` with roles; ``stored`` holds interaction
    records, and a message holds a result if it is the reply
    (``support_tweet_id``) of one. A seed's walk covers the hops below its stop,
    which are reduced and reported as usual (``source`` ``walk``); the stored
    first-touch records of the stop message are reported again (``source``
    ``stored``), once per seed that stops there. Only results stored before the
    run count, so the result does not depend on the order seeds are processed in.

    The walk is the doubling walk over links cut at the stops, so no per-seed
    chain rows are built.
    """
    replies = stored.select(F.col("support_tweet_id").alias("id"))
    walked_state, _ = walk_up(cut_links(links, replies))
    kept = first_seed_per_anchor(roles_from_walk(walked_state, seeds))
    walked = thread_report(first_touch_pairs(kept), store, rules).select(*REPORT12).withColumn("source", F.lit("walk"))
    stop_ids = (
        seeds.select("seed_id")
        .join(walked_state.select(F.col("id").alias("seed_id"), "top_id", "top_end"), "seed_id", "inner")
        .where(F.col("top_end") == F.lit(END_STOP))
        .select(F.col("top_id").alias("support_tweet_id"))
    )
    flags = flag_columns(rules, "support_tweet_text")
    reused = (
        stored.where(F.col("gos_type") == F.lit("first_touch"))
        .join(stop_ids, "support_tweet_id", "inner")
        .select(
            F.col("user_tweet_id").cast("string").alias("post_id"),
            F.col("user_tweet_url").alias("post_url"),
            F.col("user_tweet_date").alias("post_ts"),
            F.col("user_tweet_text").alias("post_text"),
            F.to_date("user_tweet_date").alias("post_day"),
            F.col("support_tweet_date").alias("reply_ts"),
            F.col("support_tweet_text").alias("reply_text"),
            F.col("support_gos").alias("gos"),
            *[yes_no(flags[u]).alias(u) for u in FLAG_USES],
            F.lit("stored").alias("source"),
        )
    )
    return walked.unionByName(reused)
