"""Incremental refresh of thread results when new archived copies arrive.

The thread state is three tables, each linear in the data: the stored messages, one row of
reduced roles per seed, and the interaction records. Every row carries its *conversation*:
the highest message known above it, stored or not. A conversation that waits for a missing
parent is therefore named after that parent, and replies to the same missing message are one
conversation before it arrives.

A batch touches the conversations of its messages and of their parents, which the names tell
without walking anything. Only those are walked again (``walk_up``: log-depth rounds over
their messages), and all their rows are replaced. Chains never leave a conversation, so every
other row still holds and the result equals a full recompute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.config import Rules
from replyscope.functions.links import message_url
from replyscope.operators import chains as chain_ops
from replyscope.operators import roles as role_ops
from replyscope.operators import store as store_ops
from replyscope.operators import threads as thread_ops
from replyscope.operators.interactions import FIRST_TOUCH, SUPPORT, interaction_records
from replyscope.session import materialize, stored
from replyscope.sources.export import export_seeds
from replyscope.sources.sinks import read_latest, write_version

STATE_TABLES = ("store", "roles", "interactions")


@dataclass(frozen=True)
class ThreadState:
    """``store`` holds ``message_store``'s columns, ``conversation`` and the mark ``unanswered``."""

    store: DataFrame
    roles: DataFrame
    interactions: DataFrame

    def save(self, folder: str, version: int | None = None) -> "ThreadState":
        """Write every table as a new version under ``folder`` and return the state read back."""
        spark = self.store.sparkSession
        out = {}
        for name in STATE_TABLES:
            df = getattr(self, name)
            path = write_version(df, f"{folder.rstrip('/')}/{name}", version)
            out[name] = spark.read.schema(df.schema).parquet(path)
        return ThreadState(**out)

    @staticmethod
    def load(spark, folder: str) -> "ThreadState | None":
        tables = {name: read_latest(spark, f"{folder.rstrip('/')}/{name}") for name in STATE_TABLES}
        if any(t is None for t in tables.values()):
            return None
        return ThreadState(**tables)


def parsed_export(export: DataFrame, rules: Rules) -> DataFrame:
    """``export_seeds`` of an export; one that is parsed already stays as it is."""
    return export if "is_seed" in export.columns else export_seeds(export, rules)


def with_marks(names: DataFrame, on_chain: DataFrame, export: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Add ``unanswered`` to ``names`` (``id``, ``conversation``), in one shuffle of ids.

    It tells whether the export lists the message as a customer's, and it is neither dead nor on a
    chain. ``export`` is the parsed export, ``on_chain`` lists ids on any seed's chain.
    """
    listed = export.where(~F.col("is_seed")).select(F.col("message_id").alias("id"), F.lit(True).alias("listed"))
    settled = tombstones.select("id").union(on_chain.select("id")).withColumn("settled", F.lit(True))
    said = names.unionByName(listed, allowMissingColumns=True).unionByName(settled, allowMissingColumns=True)
    marks = said.groupBy("id").agg(
        F.max("conversation").alias("conversation"),
        (F.coalesce(F.bool_or("listed"), F.lit(False)) & F.bool_or("settled").isNull()).alias("unanswered"),
    )
    return marks.where(F.col("conversation").isNotNull())


def unanswered_report(store: DataFrame) -> DataFrame:
    """The unanswered thread report, read off the stored marks."""
    return store.where("unanswered").select(
        F.col("id").cast("string").alias("post_id"), message_url(F.col("user_id"), F.col("id")).alias("post_url"),
        F.col("created_ts").alias("post_ts"), F.col("text").alias("post_text"),
    )


def build_state(store: DataFrame, export: DataFrame, tombstones: DataFrame, rules: Rules) -> ThreadState:
    """Compute the thread state of whole conversations from their messages (see ``message_store``)."""
    export = parsed_export(export, rules)
    seeds = thread_ops.stored_seeds(export, store)
    links = materialize(chain_ops.parent_links(store, tombstones, role_ops.role_column(rules)))
    walked, jumps = chain_ops.walk_up(links)
    tops = store.select(F.col("id").alias("top_id"), F.col("in_reply_to_status_id").alias("above"))
    names = materialize(
        walked.select("id", "top_id").join(tops, "top_id").select("id", F.coalesce("above", "top_id").alias("conversation"))
    )
    # Stored, so that Spark knows how small they are and sends them to the texts, not the texts to them.
    marks = stored(with_marks(names, chain_ops.chain_members(seeds, jumps), export, tombstones))
    roles = materialize(thread_ops.roles_from_walk(walked, seeds))
    kept = thread_ops.first_seed_per_anchor(roles)
    # Both kinds together, so that the texts are looked up once.
    touch = thread_ops.first_touch_pairs(kept).withColumn("gos_type", F.lit(FIRST_TOUCH))
    support = thread_ops.first_support_pairs(kept).withColumn("gos_type", F.lit(SUPPORT))
    # Pairs get their conversation before their texts, which then need not be shuffled for it.
    pairs = touch.unionByName(support).join(names.withColumnRenamed("id", "post_key"), "post_key")
    carried = ("gos_type", "conversation")
    records = interaction_records(thread_ops.thread_report(pairs, store, rules, keep=carried), carried)
    return ThreadState(store.join(marks, "id"), roles.join(names.withColumnRenamed("id", "seed_id"), "seed_id"), records)


def touched_conversations(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Names of the stored conversations that a batch of raw copies may change, ``(conversation)``.

    A message changes the conversation that holds it, the one it answers into, and the one that
    waited for it. Most messages start or continue conversations of their own batch, so the names
    are few. They are stored, so that their true size is known: Spark then sends them to the tasks
    that read the stored tables, instead of shuffling those tables with all their texts.
    """
    ids = materialize(
        batch.select(F.explode(F.array("id", "in_reply_to_status_id")).alias("id")).where(F.col("id").isNotNull()).distinct()
    )
    held = store.select("id", "conversation").join(ids, "id", "left_semi").select("conversation")
    waiting = store.select("conversation").join(ids.withColumnRenamed("id", "conversation"), "conversation", "left_semi")
    return stored(held.union(waiting).distinct())


def refresh_threads(
    state: ThreadState,
    batch: DataFrame,
    export: DataFrame,
    tombstones: DataFrame,
    rules: Rules,
    full: bool = False,
) -> ThreadState:
    """Apply a batch of raw archive copies to the thread state.

    Only the conversations that the batch touches are walked, and only their rows are replaced;
    with ``full`` all are. Both give the same rows. Export and tombstones must be those that the
    state was made with; after a change of either, refresh with ``full``.
    """
    messages = state.store.drop("conversation", "unanswered")
    if full:
        return build_state(stored(store_ops.upsert_messages(messages, batch)), export, tombstones, rules)
    touched = touched_conversations(state.store, batch)
    old = state.store.join(touched, "conversation", "left_semi").select(messages.columns)
    fresh = build_state(stored(store_ops.upsert_messages(old, batch)), export, tombstones, rules)

    def replaced(name: str) -> DataFrame:
        return getattr(state, name).join(touched, "conversation", "left_anti").unionByName(getattr(fresh, name))

    return ThreadState(**{name: replaced(name) for name in STATE_TABLES})
