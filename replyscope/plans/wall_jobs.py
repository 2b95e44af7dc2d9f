"""Wall-channel jobs over the stored tables; each takes ``(spark, base)`` and returns a DataFrame."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import Rules, load_rules
from replyscope.operators import message_language as language_ops
from replyscope.operators import wall as wall_ops
from replyscope.operators.roles import is_brand_author
from replyscope.operators.store import message_store
from replyscope.plans.context import Tables
from replyscope.plans.output import write_table
from replyscope.session import materialize, new_work_dir


def _rules(t: Tables, run_time: datetime | None) -> Rules:
    return load_rules(t.brand_accounts, t.marker_rules, run_time)


def wall_customer_posts(spark: SparkSession, base: str, run_time: datetime | None = None, out: str | None = None) -> DataFrame:
    """Customer posts on the brand page inside the reporting window."""
    t = Tables(spark, base)
    return write_table(wall_ops.customer_posts(t.wall_posts, _rules(t, run_time)), "wall_customer_posts", out)


def wall_first_touch(spark: SparkSession, base: str, run_time: datetime | None = None, out: str | None = None) -> DataFrame:
    """Whole hours from each customer post to its earliest brand comment."""
    t = Tables(spark, base)
    report = wall_ops.wall_first_touch(t.wall_posts, t.wall_comments, _rules(t, run_time))
    return write_table(report, "wall_first_touch", out)


def wall_first_support(spark: SparkSession, base: str, run_time: datetime | None = None, out: str | None = None) -> DataFrame:
    """Whole hours from each customer post to its earliest support comment, with tags."""
    t = Tables(spark, base)
    report = wall_ops.wall_first_support(t.wall_posts, t.wall_comments, _rules(t, run_time))
    return write_table(report, "wall_first_support", out)


def wall_unanswered(spark: SparkSession, base: str, run_time: datetime | None = None, out: str | None = None) -> DataFrame:
    """Customer posts with no page or support comment inside the window."""
    t = Tables(spark, base)
    report = wall_ops.wall_unanswered(t.wall_posts, t.wall_comments, _rules(t, run_time))
    return write_table(report, "wall_unanswered", out)


def wall_brand_replies(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Every customer post paired with each brand comment on it, marking support comments."""
    t = Tables(spark, base)
    return wall_ops.wall_brand_replies(t.wall_posts, t.wall_comments, _rules(t, run_time))


def wall_post_permalinks(spark: SparkSession, base: str) -> DataFrame:
    """The public link of every wall post (null if its id has no page prefix)."""
    t = Tables(spark, base)
    return wall_ops.wall_post_permalinks(t.wall_posts, load_rules(t.brand_accounts))


def wall_daily_summary(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Per UTC day of customer posts: posts, first-touch, support and unanswered rows, and mean first-touch hours."""
    t = Tables(spark, base)
    rules = _rules(t, run_time)
    posts, comments = t.wall_posts, t.wall_comments
    customer = wall_ops.customer_posts(posts, rules).select(F.to_date("post_ts").alias("post_day"))
    touch = wall_ops.wall_first_touch(posts, comments, rules).select("post_day", "gos")
    support = wall_ops.wall_first_support(posts, comments, rules).select("post_day")
    unanswered = wall_ops.wall_unanswered(posts, comments, rules).select(F.to_date("post_ts").alias("post_day"))
    tagged = (
        customer.select("post_day", F.lit("post").alias("kind"), F.lit(None).cast("double").alias("gos"))
        .unionByName(touch.select("post_day", F.lit("touch").alias("kind"), F.col("gos").cast("double")))
        .unionByName(support.select("post_day", F.lit("support").alias("kind"), F.lit(None).cast("double").alias("gos")))
        .unionByName(unanswered.select("post_day", F.lit("unanswered").alias("kind"), F.lit(None).cast("double").alias("gos")))
    )
    daily = tagged.groupBy("post_day").agg(
        F.count_if(F.col("kind") == "post").alias("n_posts"),
        F.count_if(F.col("kind") == "touch").alias("n_first_touch"),
        F.count_if(F.col("kind") == "support").alias("n_support"),
        F.count_if(F.col("kind") == "unanswered").alias("n_unanswered"),
        F.avg(F.when(F.col("kind") == "touch", F.col("gos"))).alias("mean_gos"),
    )
    return daily.where(F.col("n_posts") > 0).select(
        "post_day",
        *[F.col(c).cast("long").alias(c) for c in ("n_posts", "n_first_touch", "n_support", "n_unanswered")],
        F.col("mean_gos").cast("double"),
    )


def wall_post_languages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The language of every customer post, learned from thread customers' labelled messages.

    A tenth of the distinct texts is kept out of learning; how many of them are told right is
    written per language as table ``wall_post_language_accuracy``.
    """
    t = Tables(spark, base)
    rules = load_rules(t.brand_accounts)
    labelled = materialize(
        message_store(t.thread_messages)
        .where(~is_brand_author(rules) & F.col("lang").isNotNull() & (F.col("lang") != "und"))
        .select("id", "text", "lang", (F.crc32("text") % 10 == 0).alias("kept_out"))
    )
    learned = labelled.where(~F.col("kept_out"))
    votes = language_ops.learn_votes(learned)
    most = learned.groupBy("lang").count().orderBy(F.desc("count"), "lang").first()
    usual = most["lang"] if most else None

    out = out or new_work_dir(spark, "tables")
    accuracy = language_ops.language_accuracy(labelled.where("kept_out"), votes, usual)
    write_table(accuracy, "wall_post_language_accuracy", out)

    by_others = F.coalesce(F.col("from_user_id") != F.lit(rules.wall_support_id), F.lit(True))
    posts = wall_ops.customer_posts(t.wall_posts.where(by_others), rules)
    told = language_ops.message_languages(posts.select(F.col("post_id").alias("id"), F.col("post_text").alias("text")), votes, usual)
    return write_table(told.select(F.col("id").alias("post_id"), "lang"), "wall_post_languages", out)
