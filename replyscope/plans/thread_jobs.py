"""Thread-channel jobs over the stored tables; each takes ``(spark, base)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.functions.links import message_url
from replyscope.functions.timestamps import (
    parse_created_at,
    render_api,
    render_database,
    render_report,
    serial_date,
)
from replyscope.operators import chains as chain_ops
from replyscope.operators import roles as role_ops
from replyscope.operators import store as store_ops
from replyscope.operators import threads as thread_ops
from replyscope.operators.interactions import stored_interaction_lookup as lookup_interactions
from replyscope.operators.interactions import to_interactions
from replyscope.operators.suggestions import reply_suggestions as suggest_replies
from replyscope.operators.threads import REPORT4, REPORT12
from replyscope.plans.context import ThreadContext, public
from replyscope.plans.output import write_table
from replyscope.session import materialize

STORE_PUBLIC = store_ops.STORE_COLUMNS


def message_store(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One current row per message id with a typed creation time, written as the message store."""
    ctx = ThreadContext(spark, base)
    return write_table(public(ctx.store, STORE_PUBLIC), "message_store", out)


def message_roles(spark: SparkSession, base: str) -> DataFrame:
    """Every stored message as customer, support, reply or broadcast, by its author and support markers."""
    ctx = ThreadContext(spark, base)
    return role_ops.message_roles(ctx.stored("user_id", "text", "in_reply_to_status_id"), ctx.rules)


def export_seeds(spark: SparkSession, base: str) -> DataFrame:
    """Export rows in order, with message ids from links and the brand-seed flag."""
    return ThreadContext(spark, base).export


def reply_chains(spark: SparkSession, base: str) -> DataFrame:
    """Every stored brand seed's chain of messages up to the root or the first gap."""
    return ThreadContext(spark, base).chains.select("seed_id", "hop", "id", "chain_end")


def customer_run_heads(spark: SparkSession, base: str) -> DataFrame:
    """Customer rows of every seed's chain, marking the one nearest the seed in each run of customer messages."""
    ctx = ThreadContext(spark, base)
    return thread_ops.customer_run_heads(ctx.chains)


def thread_roles(spark: SparkSession, base: str) -> DataFrame:
    """Each seed's anchor customer message, first-touch reply and first support reply, read off the doubling walk."""
    return ThreadContext(spark, base).thread_roles().select(
        "seed_id", "anchor_id", "touch_id", "support_id", "chain_end"
    )


def _written(ctx: ThreadContext, report: DataFrame, name: str, columns, out: str | None) -> DataFrame:
    return write_table(public(report, columns), name, out)


def thread_first_touch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hours from each anchor to the first brand reply in its thread, with agent and escalation tags."""
    ctx = ThreadContext(spark, base)
    return _written(ctx, ctx.first_touch(), "thread_first_touch", REPORT12, out)


def thread_first_support(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hours from each anchor to the first support-marked reply in its thread."""
    ctx = ThreadContext(spark, base)
    return _written(ctx, ctx.first_support(), "thread_first_support", REPORT12, out)


def thread_unanswered(spark: SparkSession, base: str) -> DataFrame:
    """Exported customer messages on no brand reply chain and not dead."""
    return public(ThreadContext(spark, base).unanswered(), REPORT4)


def reply_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For each unanswered message, the most similar answered one and its first reply, as a draft for the care team."""
    ctx = ThreadContext(spark, base)
    # Both reports are read several times by the search.
    return suggest_replies(materialize(public(ctx.unanswered(), REPORT4)), materialize(public(ctx.first_touch(), REPORT12)))


def message_response_lookup(spark: SparkSession, base: str, ids: DataFrame | None = None) -> DataFrame:
    """Response times of chosen brand messages (``ids`` with an ``id`` column; all stored ones by default).

    Each message is judged by its own chain, whether or not an export lists it. Other ids, and
    messages without an anchor or a touch, give no row.
    """
    ctx = ThreadContext(spark, base)
    # Dead ids only name the way a chain ends, which plays no part here.
    no_tombstones = ctx.store.select("id").where(F.lit(False))
    links = materialize(chain_ops.parent_links(ctx.store, no_tombstones, role_ops.role_column(ctx.rules)))
    brand = links.where(F.col("role") != F.lit("customer")).select("id")
    chosen = brand if ids is None else brand.join(ids.select("id").distinct(), "id", "left_semi")
    return thread_ops.response_times(chain_ops.walk_up(links)[0].join(chosen, "id", "left_semi"), ctx.store)


def thread_exchange_times(spark: SparkSession, base: str) -> DataFrame:
    """Every directly answered customer message and its earliest answering seed."""
    ctx = ThreadContext(spark, base)
    pairs = thread_ops.exchange_pairs(ctx.seeds, ctx.store, ctx.roles)
    return public(thread_ops.thread_report(pairs, ctx.store, ctx.rules), REPORT12)


def thread_first_touch_earliest_anchor(spark: SparkSession, base: str) -> DataFrame:
    """First touch measured from the first message of the oldest customer run."""
    ctx = ThreadContext(spark, base)
    kept = thread_ops.first_seed_per_anchor(ctx.thread_roles("earliest"))
    report = thread_ops.thread_report(thread_ops.first_touch_pairs(kept), ctx.store, ctx.rules)
    return public(report, REPORT12)


def thread_first_touch_fastest(spark: SparkSession, base: str) -> DataFrame:
    """First touch where each anchor takes the earliest reply over all its seeds."""
    ctx = ThreadContext(spark, base)
    fastest = thread_ops.fastest_touch_per_anchor(ctx.thread_roles(), ctx.store)
    pairs = fastest.select(F.col("anchor_id").alias("post_key"), F.col("touch_id").alias("reply_id"))
    return public(thread_ops.thread_report(pairs, ctx.store, ctx.rules), REPORT12)


def thread_first_touch_clean(spark: SparkSession, base: str) -> DataFrame:
    """First touch without negative delays and without chains broken at a dead or missing message."""
    ctx = ThreadContext(spark, base)
    report = ctx.first_touch().where(
        (F.col("gos").isNull() | (F.col("gos") >= 0)) & (F.col("chain_end") == F.lit(chain_ops.END_ROOT))
    )
    return public(report, REPORT12)


def thread_interactions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Interaction records of the thread reports, written as the interactions table."""
    ctx = ThreadContext(spark, base)
    return write_table(to_interactions(ctx.first_touch(), ctx.first_support()), "interactions", out)


def stored_interaction_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Stored records whose reply is one of the export's brand seeds, tagged again by thread markers."""
    ctx = ThreadContext(spark, base)
    interactions = materialize(to_interactions(ctx.first_touch(), ctx.first_support()))
    reply_ids = ctx.export.where(F.col("is_seed")).select(F.col("message_id").alias("id")).distinct()
    return lookup_interactions(interactions, reply_ids, ctx.rules)


def conversation_roots(spark: SparkSession, base: str) -> DataFrame:
    """For every stored message the oldest stored ancestor, its distance, and how the conversation ends."""
    ctx = ThreadContext(spark, base)
    return ctx.bare_walk[0].select("id", "top_id", "depth", "top_end")


def conversation_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Size, depth, brand share and time span of every reconstructed conversation."""
    ctx = ThreadContext(spark, base)
    roots = ctx.walk[0].select("id", "top_id", "depth")
    rows = roots.join(ctx.store.select("id", "created_ts"), "id").join(ctx.roles.select("id", "is_brand"), "id")
    return rows.groupBy("top_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("is_brand").alias("n_brand"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("created_ts").alias("first_ts"),
        F.max("created_ts").alias("last_ts"),
    )


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Stored replies fetched before their stored parent: the arrivals that can change a finished thread."""
    return store_ops.late_arrivals(ThreadContext(spark, base).thread_messages)


def brand_reply_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per brand account, its stored messages counted by role (support, reply, broadcast)."""
    return role_ops.brand_reply_mix(message_roles(spark, base))


def reply_tags(spark: SparkSession, base: str) -> DataFrame:
    """Every stored brand message with its agent, care-team and escalation flags from the thread markers."""
    ctx = ThreadContext(spark, base)
    return role_ops.reply_tags(ctx.stored("user_id", "text"), ctx.rules)


def message_permalinks(spark: SparkSession, base: str) -> DataFrame:
    """The public link of every stored thread message (null if the message has no id)."""
    store = ThreadContext(spark, base).stored("user_id")
    return store.select("id", message_url(F.col("user_id"), F.col("id")).alias("url"))


def report_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each stored message's time in report, API and database styles, and its UTC day."""
    store = ThreadContext(spark, base).stored("created_ts")
    return store.select(
        "id",
        render_report("created_ts").alias("report_text"),
        render_api("created_ts").alias("api_text"),
        render_database("created_ts").alias("db_text"),
        F.to_date("created_ts").alias("day"),
    )


def serial_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every stored message's time as a spreadsheet serial date: days since 1899-12-30 plus the day fraction."""
    store = ThreadContext(spark, base).stored("created_ts")
    return store.select("id", serial_date("created_ts").alias("serial"))


def timestamp_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Creation time of every archived copy, typed from its three possible text formats."""
    tm = ThreadContext(spark, base).thread_messages
    copies = tm.select("seq", "id", "created_at").groupBy("seq").agg(
        F.first(F.struct("id", "created_at")).alias("c")
    )
    ts, fmt = parse_created_at(F.col("c.created_at"))
    return copies.select("seq", F.col("c.id").alias("id"), ts.alias("created_ts"), fmt.alias("created_format"))


def live_messages(spark: SparkSession, base: str) -> DataFrame:
    """The message store without messages known to be dead."""
    ctx = ThreadContext(spark, base)
    return store_ops.live_messages(ctx.stored("user_id", "created_ts"), ctx.tombstones).select("id", "user_id", "created_ts")


def export_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Stored messages named by the export; listed-twice ids give one row, unknown ids none."""
    ctx = ThreadContext(spark, base)
    ids = ctx.export.select(F.col("message_id").alias("id"))
    # Copies are looked up before they are merged, so only the asked ones are shuffled and read in full.
    copies = store_ops.lookup_by_ids(ctx.thread_messages, ids)
    return store_ops.store_columns(copies, "user_id", "created_ts", "text")


def hydrated_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every stored message joined to its stored author; messages without a stored author are dropped."""
    ctx = ThreadContext(spark, base)
    return store_ops.hydrate_messages(ctx.stored("user_id", "created_ts", "text"), ctx.table("accounts"))


def archive_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """The archive with the first copy (lowest seq) of every id, as when fetched copies merge in first-write-wins."""
    return store_ops.first_seen(ThreadContext(spark, base).thread_messages)


def account_store(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Accounts upserted with the latest author snapshot of archived messages, written as a new version."""
    ctx = ThreadContext(spark, base)
    merged = store_ops.upsert_accounts(ctx.table("accounts"), ctx.thread_messages)
    return write_table(merged, "accounts", out)


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Brand export rows, customer export rows (both with usable ids, repeats counted) and archived ids."""
    ctx = ThreadContext(spark, base)
    export = ctx.export.where(F.col("message_id").isNotNull()).groupBy("is_seed").count()
    brand = export.where(F.col("is_seed")).select(F.lit("brand_export").alias("source"), F.col("count").alias("n"))
    customer = export.where(~F.col("is_seed")).select(F.lit("customer_export").alias("source"), F.col("count").alias("n"))
    archive = ctx.thread_messages.select("id").distinct().agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("archive").alias("source"), "n"
    )
    counts = brand.unionByName(customer).unionByName(archive)
    sources = spark.createDataFrame([("brand_export",), ("customer_export",), ("archive",)], "source string")
    return sources.join(counts, "source", "left").select(
        "source", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )

