"""Cross-channel and summary jobs over the stored tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import DEFAULT_RUN_TIME, FLAG_USES
from replyscope.functions.markers import contains_any, yes_no
from replyscope.operators import queues as queue_ops
from replyscope.operators import summaries as summary_ops
from replyscope.operators import wall as wall_ops
from replyscope.operators.cases import customer_cases as customer_cases_of
from replyscope.operators.roles import is_brand_author
from replyscope.operators.store import message_store
from replyscope.operators.surges import word_surges as surging_words
from replyscope.operators.threads import REPORT4, REPORT12
from replyscope.plans.context import ThreadContext, public

# The hours over which the open queue is reported unless others are asked for.
QUEUE_START = datetime(2023, 12, 1, tzinfo=UTC)
QUEUE_END = DEFAULT_RUN_TIME
# The days whose words are judged unless others are asked for; 28 days of messages lie before the first.
SURGES_FIRST = date(2023, 12, 29)
SURGES_LAST = date(2024, 3, 14)


def _channels(spark: SparkSession, base: str, run_time: datetime | None) -> tuple[ThreadContext, DataFrame]:
    ctx = ThreadContext(spark, base, run_time=run_time)
    t = ctx.tables
    wall = wall_ops.wall_first_touch(t.wall_posts, t.wall_comments, ctx.rules)
    both = summary_ops.channel_first_touch(public(ctx.first_touch(), REPORT12), wall)
    return ctx, both


def channel_first_touch(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """First-touch delays of both channels in one table (wall hours as doubles)."""
    return _channels(spark, base, run_time)[1]


def daily_response_summary(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Per channel and day: first-touch rows, and mean, median, minimum and maximum delay in hours."""
    return summary_ops.daily_response_summary(_channels(spark, base, run_time)[1])


def response_time_percentiles_approx(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile first-touch delay per channel."""
    return summary_ops.response_time_percentiles(_channels(spark, base, run_time)[1])


def distinct_customers_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of customer messages: message count and distinct customers."""
    ctx = ThreadContext(spark, base)
    customers = ctx.roles.where(F.col("role") == F.lit("customer")).select("id")
    msgs = (
        ctx.store.where(F.col("created_ts").isNotNull())
        .join(customers, "id", "left_semi")
        .select(F.to_date("created_ts").alias("day"), "user_id")
    )
    return summary_ops.distinct_customers(msgs)


def unanswered_backlog_daily(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Unanswered customer messages per channel and UTC day of the message."""
    ctx = ThreadContext(spark, base, run_time=run_time)
    t = ctx.tables
    wall = wall_ops.wall_unanswered(t.wall_posts, t.wall_comments, ctx.rules)
    return summary_ops.unanswered_backlog(public(ctx.unanswered(), REPORT4), wall)


def agent_attribution(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Rows attributed to each agent, the care team and escalations, per report."""
    ctx = ThreadContext(spark, base, run_time=run_time)
    t = ctx.tables
    return summary_ops.agent_attribution(
        {
            "thread_first_touch": ctx.first_touch(),
            "thread_first_support": ctx.first_support(),
            "wall_first_support": wall_ops.wall_first_support(t.wall_posts, t.wall_comments, ctx.rules),
        }
    )


def agent_daily_load(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Per channel, day and agent/team/escalation flag: attributed first replies and their mean delay.

    The thread side uses first-touch replies; the wall side uses first support comments,
    the only wall report that carries the flags.
    """
    ctx = ThreadContext(spark, base, run_time=run_time)
    t = ctx.tables
    return summary_ops.agent_daily_load(
        {
            "thread": public(ctx.first_touch(), REPORT12),
            "wall": wall_ops.wall_first_support(t.wall_posts, t.wall_comments, ctx.rules),
        }
    )


def service_level_daily(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Per channel and day: how many first touches came within 1, 4 and 24 hours."""
    return summary_ops.service_level_daily(_channels(spark, base, run_time)[1])


def hourly_load_profile(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Customer messages and first touches per channel, UTC weekday and hour, for staffing the care team."""
    ctx = ThreadContext(spark, base, run_time=run_time)
    t = ctx.tables
    customers = ctx.roles.where(F.col("role") == F.lit("customer")).select("id")
    thread_msgs = ctx.store.join(customers, "id", "left_semi").select(
        F.lit(summary_ops.THREAD).alias("channel"), F.col("created_ts").alias("ts")
    )
    wall_msgs = wall_ops.customer_posts(t.wall_posts, ctx.rules).select(
        F.lit(summary_ops.WALL).alias("channel"), F.col("post_ts").alias("ts")
    )
    wall_touch = wall_ops.wall_first_touch(t.wall_posts, t.wall_comments, ctx.rules)
    touches = public(ctx.first_touch(), REPORT12).select(
        F.lit(summary_ops.THREAD).alias("channel"), "post_ts", F.col("gos").cast("double").alias("gos")
    ).unionByName(
        wall_touch.select(F.lit(summary_ops.WALL).alias("channel"), "post_ts", F.col("gos").cast("double").alias("gos"))
    )
    return summary_ops.hourly_load_profile(thread_msgs.unionByName(wall_msgs), touches)


def repeat_contacts(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Per channel and day: first-touched posts, and those whose customer had another within 7 days before.

    Customers who come back soon after being answered point at issues the first
    reply did not settle. Thread posts take their author from the store; wall posts
    from the post's author.
    """
    ctx = ThreadContext(spark, base, run_time=run_time)
    t = ctx.tables
    authors = ctx.store.select(F.col("id").alias("post_key"), F.col("user_id").cast("string").alias("customer"))
    thread = ctx.first_touch().select("post_key", "post_id", "post_ts").join(authors, "post_key", "left").select(
        F.lit(summary_ops.THREAD).alias("channel"), "post_id", "customer", "post_ts"
    )
    wall_authors = t.wall_posts.select("post_id", F.col("from_user_id").alias("customer"))
    wall = (
        wall_ops.wall_first_touch(t.wall_posts, t.wall_comments, ctx.rules)
        .select("post_id", "post_ts")
        .join(wall_authors, "post_id", "left")
        .select(F.lit(summary_ops.WALL).alias("channel"), "post_id", "customer", "post_ts")
    )
    return summary_ops.repeat_contacts(thread.unionByName(wall))


def first_contact_resolution(spark: SparkSession, base: str, run_time: datetime | None = None) -> DataFrame:
    """Share of first-touched posts whose customer did not come back within 7 days, by who replied first."""
    ctx = ThreadContext(spark, base, run_time=run_time)
    t = ctx.tables
    authors = ctx.store.select(F.col("id").alias("post_key"), F.col("user_id").cast("string").alias("customer"))
    thread = ctx.first_touch().select("post_key", "post_id", "post_ts", *FLAG_USES).join(authors, "post_key", "left")
    wall_authors = t.wall_posts.select("post_id", F.col("from_user_id").alias("customer"))
    wall = wall_ops.wall_first_touch(t.wall_posts, t.wall_comments, ctx.rules).join(wall_authors, "post_id", "left")
    wall_flags = [
        yes_no(contains_any("reply_text", ctx.rules.patterns(wall_ops.WALL, use))).alias(use) for use in FLAG_USES
    ]
    columns = ["channel", "post_id", "customer", "post_ts", *FLAG_USES]
    return summary_ops.first_contact_resolution(
        thread.withColumn("channel", F.lit(summary_ops.THREAD)).select(columns).unionByName(
            wall.select(F.lit(summary_ops.WALL).alias("channel"), "post_id", "customer", "post_ts", *wall_flags)
        )
    )


def _waiting_posts(ctx: ThreadContext) -> DataFrame:
    """Customer posts of both channels with the time of their first reply, null if they never got one."""
    t = ctx.tables
    answered = ctx.first_touch().where(F.col("reply_ts").isNotNull()).select("post_ts", "reply_ts")
    thread = answered.unionByName(ctx.unanswered().select("post_ts"), allowMissingColumns=True)
    wall = wall_ops.posts_with_first_reply(t.wall_posts, t.wall_comments, ctx.rules).select("post_ts", "reply_ts")
    return thread.withColumn("channel", F.lit(summary_ops.THREAD)).unionByName(
        wall.withColumn("channel", F.lit(summary_ops.WALL))
    )


def open_queue_hourly(
    spark: SparkSession, base: str, first: datetime = QUEUE_START, last: datetime = QUEUE_END
) -> DataFrame:
    """Customer posts waiting for a first reply at every full hour, per channel, for staffing and alarms."""
    posts = _waiting_posts(ThreadContext(spark, base))
    return queue_ops.open_queue_hourly(posts, [summary_ops.THREAD, summary_ops.WALL], first, last)


def answer_curve(spark: SparkSession, base: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Per channel, the chance that a post is answered within so many hours, counting those that still wait."""
    return queue_ops.answer_curve(_waiting_posts(ThreadContext(spark, base, run_time=run_time)), run_time)


def customer_cases(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's contacts with the brand joined into cases, with span, effort and who wrote last."""
    ctx = ThreadContext(spark, base)
    return customer_cases_of(message_store(ctx.thread_messages), ctx.accounts)


def word_surges(spark: SparkSession, base: str, first: date = SURGES_FIRST, last: date = SURGES_LAST) -> DataFrame:
    """Words that far more customers of a channel use on a day than usual: signs of an outage or a faulty release."""
    ctx = ThreadContext(spark, base)
    rules = ctx.accounts
    thread = ctx.stored("user_id", "created_ts", "text").where(~is_brand_author(rules)).select(
        F.lit(summary_ops.THREAD).alias("channel"), F.col("user_id").cast("string").alias("customer"),
        F.col("created_ts").alias("at"), "text",
    )
    by_support = F.coalesce(F.col("from_user_id") == F.lit(rules.wall_support_id), F.lit(False))
    wall = ctx.table("wall_posts").where(wall_ops.is_customer_post(rules) & ~by_support).select(
        F.lit(summary_ops.WALL).alias("channel"), F.col("from_user_id").alias("customer"),
        F.col("posted_at").alias("at"), F.col("message").alias("text"),
    )
    return surging_words(thread.unionByName(wall), first, last)
