"""Aggregate views over the reports: cross-channel delays, daily statistics and attribution counts.

All statistics are grouped aggregations that combine partially on the map side.
The daily median is exact (``percentile_disc``) and holds one count per distinct
delay value, not per row; percentiles use Spark's sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replyscope.config import FLAG_USES

THREAD = "thread"
WALL = "wall"

# Rank error of the percentile sketch, as a share of the row count.
PERCENTILE_ACCURACY = 10_000
# Service levels reported, in hours: a first touch within this delay meets the level.
SERVICE_LEVEL_HOURS = (1, 4, 24)


def channel_first_touch(thread_first_touch: DataFrame, wall_first_touch: DataFrame) -> DataFrame:
    """First-touch rows of both channels in one table: channel, post id, post day and delay in hours."""
    def part(df: DataFrame, channel: str) -> DataFrame:
        return df.select(
            F.lit(channel).alias("channel"), "post_id", "post_day", F.col("gos").cast("double").alias("gos")
        )

    return part(thread_first_touch, THREAD).unionByName(part(wall_first_touch, WALL))


def daily_response_summary(first_touch: DataFrame) -> DataFrame:
    """Per channel and day: rows, and mean, lower median, minimum and maximum delay of non-null values."""
    return first_touch.groupBy("channel", "post_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("gos").alias("mean_gos"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gos)").cast("double").alias("median_gos"),
        F.min("gos").alias("min_gos"),
        F.max("gos").alias("max_gos"),
    )


def response_time_percentiles(first_touch: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile delay per channel; values come from the data."""
    valued = first_touch.where(F.col("gos").isNotNull())
    agg = valued.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gos", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return agg.select(
        "channel",
        F.col("n").cast("long").alias("n"),
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


def distinct_customers(messages: DataFrame) -> DataFrame:
    """Per UTC day: message count and distinct authors, both exact.

    ``messages`` has ``day`` and ``user_id``. Messages are first counted per day and
    author, so a very active author is one row afterwards.
    """
    per_author = messages.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_author.groupBy("day").agg(
        F.sum("n").cast("long").alias("n_messages"), F.count("user_id").alias("customers")
    )


def unanswered_backlog(thread_unanswered: DataFrame, wall_unanswered: DataFrame) -> DataFrame:
    """Unanswered rows of both channels counted per channel and UTC day."""
    rows = thread_unanswered.select(F.lit(THREAD).alias("channel"), F.to_date("post_ts").alias("day")).unionByName(
        wall_unanswered.select(F.lit(WALL).alias("channel"), F.to_date("post_ts").alias("day"))
    )
    return rows.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("n"))


def agent_attribution(reports: dict[str, DataFrame]) -> DataFrame:
    """Per report and flag: rows flagged ``Y`` and all rows; empty reports give zeros."""
    parts = []
    for name, df in reports.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(u) == F.lit("Y")).alias(u) for u in FLAG_USES],
        )
        stacked = counts.select(
            "n_rows",
            F.explode(F.array(*[F.struct(F.lit(u).alias("flag"), F.col(u).alias("n_yes")) for u in FLAG_USES])).alias("s"),
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("report"),
                F.col("s.flag").alias("flag"),
                F.col("s.n_yes").cast("long").alias("n_yes"),
                F.col("n_rows").cast("long").alias("n_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def agent_daily_load(reports: dict[str, DataFrame]) -> DataFrame:
    """Per report, day and flag: rows attributed (flag ``Y``) and their mean delay.

    ``reports`` maps a channel name to a report with ``post_day``, ``gos`` and the
    four flag columns. Days and flags without attributed rows give no row.
    """
    parts = []
    for channel, df in reports.items():
        stacked = df.select(
            "post_day",
            F.col("gos").cast("double").alias("gos"),
            F.explode(F.array(*[F.struct(F.lit(u).alias("flag"), F.col(u).alias("v")) for u in FLAG_USES])).alias("s"),
        ).where(F.col("s.v") == F.lit("Y"))
        parts.append(
            stacked.groupBy("post_day", F.col("s.flag").alias("flag"))
            .agg(F.count(F.lit(1)).alias("n_replies"), F.avg("gos").alias("mean_gos"))
            .select(F.lit(channel).alias("channel"), "post_day", "flag", "n_replies", "mean_gos")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def service_level_daily(first_touch: DataFrame) -> DataFrame:
    """Per channel and day: first-touch rows, rows with a delay, and rows answered within each service level.

    A row meets a level when its delay is known and at most that many hours
    (negative delays, a reply dated before its post, count as met). ``share_24h``
    is the share of rows with a delay that meet the 24-hour level.
    """
    timed = F.col("gos").isNotNull()
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(timed).alias("n_timed")]
    aggs += [F.count_if(timed & (F.col("gos") <= F.lit(h))).alias(f"within_{h}h") for h in SERVICE_LEVEL_HOURS]
    out = first_touch.groupBy("channel", "post_day").agg(*aggs)
    return out.select(
        "channel",
        "post_day",
        *[F.col(c).cast("long").alias(c) for c in ["n", "n_timed"] + [f"within_{h}h" for h in SERVICE_LEVEL_HOURS]],
        F.when(F.col("n_timed") > 0, F.col("within_24h") / F.col("n_timed")).alias("share_24h"),
    )


def hourly_load_profile(customer_messages: DataFrame, first_touch: DataFrame) -> DataFrame:
    """Per channel, UTC weekday (1 = Sunday) and hour: customer messages, first touches and their mean delay.

    ``customer_messages`` has ``channel`` and ``ts``; ``first_touch`` has
    ``channel``, ``post_ts`` and ``gos``. Both are tagged and grouped in one
    aggregation (partial per task, then one shuffle of at most 168 slots per
    channel), so no join is needed. Messages with no time form their own slot.
    """
    msgs = customer_messages.select(
        "channel", F.col("ts"), F.lit(1).alias("is_msg"), F.lit(0).alias("is_touch"),
        F.lit(None).cast("double").alias("gos"),
    )
    touches = first_touch.select(
        "channel", F.col("post_ts").alias("ts"), F.lit(0).alias("is_msg"), F.lit(1).alias("is_touch"),
        F.col("gos").cast("double").alias("gos"),
    )
    both = msgs.unionByName(touches)
    return both.groupBy(
        "channel", F.dayofweek("ts").alias("weekday"), F.hour("ts").alias("hour")
    ).agg(
        F.sum("is_msg").cast("long").alias("n_messages"),
        F.sum("is_touch").cast("long").alias("n_first_touch"),
        F.avg("gos").alias("mean_gos"),
    )


# A customer's new first-touched post counts as a repeat contact when the same
# customer had another first-touched post on the same channel within this many days before it.
REPEAT_WINDOW_DAYS = 7


def repeat_contacts(contacts: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per channel and day: first-touched posts, distinct customers, and repeat contacts.

    ``contacts`` has ``channel``, ``post_id``, ``customer`` and ``post_ts``, one
    row per first-touched post (repeated rows of a post count once). A post is a
    repeat when its customer has another post on the channel strictly earlier and
    at most ``window_days`` days before it. Posts with no customer or no time are
    counted in ``n_contacts`` but are never repeats and never make one.

    No step groups a customer's raw posts: posts are counted per customer, day and
    timestamp, then per customer and day (both combine partially on the map side),
    so the only per-customer window runs over at most one row per active day. A
    customer with a third of all posts still gives that window one row per day.
    Within a day every post later than the day's first is a repeat; the posts at the
    day's first timestamp are repeats when the latest post of the previous
    ``window_days`` days is close enough.
    """
    known = F.col("customer").isNotNull() & F.col("post_ts").isNotNull()
    posts = contacts.groupBy("channel", "post_id").agg(
        F.min("customer").alias("customer"), F.min("post_ts").alias("post_ts")
    )
    dated = posts.select(
        "channel",
        F.when(known, F.col("customer")).alias("customer"),
        F.to_date("post_ts").alias("post_day"),
        F.when(known, F.col("post_ts")).alias("ts"),
    )
    per_ts = dated.groupBy("channel", "customer", "post_day", "ts").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_ts.groupBy("channel", "customer", "post_day").agg(
        F.sum("n").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("n", "ts").alias("n_first"),
    )
    earlier = (
        Window.partitionBy("channel", "customer")
        .orderBy(F.unix_date("post_day"))
        .rangeBetween(-window_days, -1)
    )
    scored = per_day.withColumn("prev_ts", F.max("last_ts").over(earlier))
    close = F.col("prev_ts").isNotNull() & (
        F.col("prev_ts") >= F.col("first_ts") - F.make_dt_interval(F.lit(window_days))
    )
    repeats = F.when(
        F.col("first_ts").isNotNull(),
        F.col("n") - F.col("n_first") + F.when(close, F.col("n_first")).otherwise(F.lit(0)),
    ).otherwise(F.lit(0))
    return (
        scored.select("channel", "customer", "post_day", "n", repeats.alias("n_repeat"))
        .groupBy("channel", "post_day")
        .agg(
            F.sum("n").cast("long").alias("n_contacts"),
            F.count("customer").alias("n_customers"),
            F.sum("n_repeat").cast("long").alias("n_repeat"),
            F.count_if(F.col("n_repeat") > 0).alias("n_repeat_customers"),
        )
        .withColumn("repeat_share", F.col("n_repeat") / F.col("n_contacts"))
    )


def first_contact_resolution(contacts: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per channel, day and flag of the first reply: posts, and those whose customer did not come back soon.

    ``contacts`` has ``channel``, ``post_id``, ``customer``, ``post_ts`` and the four flag
    columns (``Y`` or ``N``), one row per first-touched post. A customer came back if another
    of their posts on the channel is later, by at most ``window_days`` days. Posts without a
    time are left out; a post without a customer is resolved.

    A customer's next post is looked for within the day, then on the next active day, so no
    window holds more than the distinct times of one day or one row per day.
    """
    dated = contacts.where(F.col("post_ts").isNotNull()).withColumn("post_day", F.to_date("post_ts"))
    keys = ["channel", "customer", "post_day"]
    times = dated.where(F.col("customer").isNotNull()).select(*keys, "post_ts").distinct()
    later = times.withColumn("later", F.lead("post_ts").over(Window.partitionBy(*keys).orderBy("post_ts")))
    days = times.groupBy(*keys).agg(F.min("post_ts").alias("first_ts"))
    days = days.withColumn(
        "next_day", F.lead("first_ts").over(Window.partitionBy("channel", "customer").orderBy("post_day"))
    ).drop("first_ts")
    next_post = later.join(days, keys).select(*keys, "post_ts", F.coalesce("later", "next_day").alias("next_ts"))
    returned = F.coalesce(
        F.col("next_ts") <= F.col("post_ts") + F.make_dt_interval(F.lit(window_days)), F.lit(False)
    )
    flags = F.array(*[F.when(F.col(u) == "Y", F.lit(u)) for u in FLAG_USES])
    return (
        dated.join(next_post, [*keys, "post_ts"], "left")
        .select("channel", "post_day", F.explode(F.array_compact(flags)).alias("flag"), returned.alias("returned"))
        .groupBy("channel", "post_day", "flag")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(~F.col("returned")).alias("n_resolved"))
        .withColumn("resolved_share", F.col("n_resolved") / F.col("n_posts"))
    )
