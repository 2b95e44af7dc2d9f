"""Structured Streaming jobs that keep stores and reports current as files arrive.

No watermark applies: a reply can arrive any time after its parent, or before
it. State therefore lives in versioned tables, not in Spark's state store. Each
micro-batch reads the state version its batch id follows, applies the batch, and
writes the next version named by batch id. A replayed batch (after a crash
between writing and committing) reads the same input version and rewrites the
same output version, so it changes nothing; a restart resumes from the stream's
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from replyscope.config import Rules
from replyscope.operators import store as store_ops
from replyscope.operators import wall as wall_ops
from replyscope.operators.refresh import (
    STATE_TABLES, ThreadState, build_state, parsed_export, refresh_threads, unanswered_report,
)
from replyscope.session import stored
from replyscope.sources.sinks import committed_versions, read_latest, remove_own_output, version_path, write_version


def _state_at(spark: SparkSession, folder: str, version: int) -> ThreadState:
    tables = {name: spark.read.parquet(version_path(f"{folder}/{name}", version)) for name in STATE_TABLES}
    return ThreadState(**tables)


def _latest_version(spark: SparkSession, folder: str) -> int | None:
    versions = [set(committed_versions(spark, f"{folder}/{name}")) for name in STATE_TABLES]
    common = set.intersection(*versions) if versions else set()
    return max(common) if common else None


def start_thread_refresh(
    spark: SparkSession,
    source_dir: str,
    source_schema,
    export: DataFrame,
    tombstones: DataFrame,
    accounts: DataFrame,
    rules: Rules,
    state_dir: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream raw archive files; per batch upsert the message store and accounts and refresh interactions.

    Also keeps the unanswered thread report current under ``state_dir/unanswered``. A batch walks
    only the conversations that it touches. Of the versions that this run writes, those that no
    restart can need any more are deleted.
    """
    state_dir = state_dir.rstrip("/")
    if _latest_version(spark, state_dir) is None:
        # Without messages nothing of the export or the tombstones counts.
        empty = spark.read.schema(source_schema).parquet(source_dir).limit(0)
        build_state(store_ops.message_store(empty), export.limit(0), tombstones.limit(0), rules).save(state_dir, version=0)
        write_version(accounts, f"{state_dir}/accounts", 0)
    # Every batch looks up messages in both, so links are parsed and dead ids collapsed once.
    listed = stored(parsed_export(export, rules).select("seed_ord", "message_id", "is_seed").where("message_id IS NOT NULL"))
    dead = stored(tombstones.select("id").distinct())

    written: dict[int, list[str]] = {}

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # This batch reads version batch_id; the one before it may still be open in a reader.
        for version in [v for v in written if v < batch_id - 1]:
            for path in written.pop(version):
                remove_own_output(session, path)
        before = _state_at(session, state_dir, batch_id)
        after = refresh_threads(before, batch, listed, dead, rules)
        saved = after.save(state_dir, version=batch_id + 1)
        known = session.read.parquet(version_path(f"{state_dir}/accounts", batch_id))
        write_version(store_ops.upsert_accounts(known, batch), f"{state_dir}/accounts", batch_id + 1)
        write_version(unanswered_report(saved.store), f"{state_dir}/unanswered", batch_id + 1)
        written[batch_id + 1] = [
            version_path(f"{state_dir}/{name}", batch_id + 1) for name in (*STATE_TABLES, "accounts", "unanswered")
        ]

    reader = spark.readStream.schema(source_schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """The latest committed version of one table kept by a streaming job."""
    return read_latest(spark, f"{state_dir.rstrip('/')}/{name}")


WALL_ROW = (
    "kind string, post_id string, page_id string, from_user_id string, ts timestamp, message string, "
    "comment_id string, parent_post_id string"
)


def start_wall_refresh(
    spark: SparkSession,
    posts_dir: str,
    posts_schema,
    comments_dir: str,
    comments_schema,
    rules: Rules,
    state_dir: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream wall posts and comments (any arrival order) and keep the wall first-touch report current.

    Both streams feed one query. Per batch the new rows are added to the stored
    posts and comments (by id, so replays add nothing), and the report rows of
    every post the batch touches are recomputed and replaced.
    """
    state_dir = state_dir.rstrip("/")

    def stream(path: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(path)

    posts = stream(posts_dir, posts_schema).select(
        F.lit("post").alias("kind"), "post_id", "page_id", "from_user_id", F.col("posted_at").alias("ts"), "message",
        F.lit(None).cast("string").alias("comment_id"), F.lit(None).cast("string").alias("parent_post_id"),
    )
    comments = stream(comments_dir, comments_schema).select(
        F.lit("comment").alias("kind"), F.lit(None).cast("string").alias("post_id"), "page_id", "from_user_id",
        F.col("commented_at").alias("ts"), "message", "comment_id", "parent_post_id",
    )
    empty_posts = spark.createDataFrame([], posts_schema)
    empty_comments = spark.createDataFrame([], comments_schema)
    if not committed_versions(spark, f"{state_dir}/posts"):
        write_version(empty_posts, f"{state_dir}/posts", 0)
        write_version(empty_comments, f"{state_dir}/comments", 0)
        write_version(wall_ops.wall_first_touch(empty_posts, empty_comments, rules), f"{state_dir}/report", 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        old_posts = session.read.parquet(version_path(f"{state_dir}/posts", batch_id))
        old_comments = session.read.parquet(version_path(f"{state_dir}/comments", batch_id))
        old_report = session.read.parquet(version_path(f"{state_dir}/report", batch_id))
        new_posts = batch.where(F.col("kind") == "post").select(
            "post_id", "page_id", "from_user_id", F.col("ts").alias("posted_at"), "message"
        )
        new_comments = batch.where(F.col("kind") == "comment").select(
            "comment_id", "parent_post_id", "page_id", "from_user_id", F.col("ts").alias("commented_at"), "message"
        )
        posts_all = old_posts.unionByName(new_posts.join(old_posts.select("post_id"), "post_id", "left_anti")).dropDuplicates(["post_id"])
        comments_all = old_comments.unionByName(
            new_comments.join(old_comments.select("comment_id"), "comment_id", "left_anti")
        ).dropDuplicates(["comment_id"])
        p_path = write_version(posts_all, f"{state_dir}/posts", batch_id + 1)
        c_path = write_version(comments_all, f"{state_dir}/comments", batch_id + 1)
        posts_v = session.read.parquet(p_path)
        comments_v = session.read.parquet(c_path)
        touched = (
            new_posts.select("post_id")
            .unionByName(new_comments.select(F.col("parent_post_id").alias("post_id")))
            .where(F.col("post_id").isNotNull())
            .distinct()
        )
        fresh = wall_ops.wall_first_touch(
            posts_v.join(touched, "post_id", "left_semi"),
            comments_v.join(touched.select(F.col("post_id").alias("parent_post_id")), "parent_post_id", "left_semi"),
            rules,
        )
        report = old_report.join(touched, "post_id", "left_anti").unionByName(fresh)
        write_version(report, f"{state_dir}/report", batch_id + 1)

    return (
        posts.unionByName(comments)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
