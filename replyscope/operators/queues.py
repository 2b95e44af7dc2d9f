"""How customer posts wait for their first reply: the open queue by hour, and the chance of an answer by delay.

Both jobs take ``posts``: ``channel``, ``post_ts`` and ``reply_ts`` (null if the post was never answered).
Posts are counted per hour first, so the windows run over hours and never over posts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replyscope.config import as_utc


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def _next_full_hour(time: Column) -> Column:
    """The first full hour at or after a time."""
    hour = F.date_trunc("hour", time)
    return F.when(hour == time, hour).otherwise(hour + _hours(1))


def open_queue_hourly(posts: DataFrame, channels: list[str], first: datetime, last: datetime) -> DataFrame:
    """Waiting posts per channel at each full hour from ``first`` to ``last``: all, over a day old, never answered.

    A post joins the queue at the first full hour at or after it and leaves at the first one at
    or after its reply; running totals of these steps give the queue. A reply dated before its
    post leaves nothing to wait for.
    """
    start, end = F.lit(as_utc(first)), F.lit(as_utc(last))
    joins, leaves = _next_full_hour(F.col("post_ts")), _next_full_hour(F.col("reply_ts"))
    day_old = F.date_trunc("hour", F.col("post_ts") + _hours(24)) + _hours(1)
    never = F.col("reply_ts").isNull()

    def step(at: Column, waiting: int, old: int, unanswered: Column) -> Column:
        counts = {"n_waiting": F.lit(waiting), "n_over_24h": F.lit(old), "n_never_answered": unanswered}
        return F.struct(F.greatest(at, start).alias("hour"), *[n.cast("long").alias(name) for name, n in counts.items()])

    steps = F.array(
        F.when(never | (joins < leaves), step(joins, 1, 0, never)),
        F.when(joins < leaves, step(leaves, -1, 0, F.lit(0))),
        F.when(never | (day_old < leaves), step(day_old, 0, 1, F.lit(0))),
        F.when(day_old < leaves, step(leaves, 0, -1, F.lit(0))),
    )
    totals = ["n_waiting", "n_over_24h", "n_never_answered"]
    changes = (
        posts.where(F.col("post_ts").isNotNull())
        .select("channel", F.explode(F.array_compact(steps)).alias("s"))
        .select("channel", "s.*")
        .where(F.col("hour") <= end)
        .groupBy("channel", "hour")
        .agg(*[F.sum(n).alias(n) for n in totals])
    )
    hours = posts.sparkSession.createDataFrame([(c,) for c in channels], "channel string").select(
        "channel", F.explode(F.sequence(start, end, _hours(1))).alias("hour")
    )
    so_far = Window.partitionBy("channel").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(changes, ["channel", "hour"], "left").select(
        "channel", "hour", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("long").alias(n) for n in totals]
    )


def answer_curve(posts: DataFrame, run_time: datetime) -> DataFrame:
    """Per channel, the share of posts answered within so many hours, by the Kaplan-Meier estimate.

    Posts without an answer at ``run_time`` count as waiting until then, so that recent ones do
    not lower the share. A reply dated before its post took no time.
    """
    now = F.lit(as_utc(run_time))
    answered = F.coalesce(F.col("reply_ts") <= now, F.lit(False))
    waited = F.timestamp_diff("HOUR", F.col("post_ts"), F.when(answered, F.col("reply_ts")).otherwise(now))
    per_wait = (
        posts.where(F.col("post_ts") <= now)
        .select("channel", F.greatest(waited, F.lit(0)).cast("long").alias("hours"), answered.alias("answered"))
        .groupBy("channel", "hours")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("answered").alias("n_answered"))
    )
    by_wait = Window.partitionBy("channel").orderBy("hours")
    at_risk = F.sum("n").over(by_wait.rowsBetween(0, Window.unboundedFollowing))
    still_open = F.product(1 - F.col("n_answered") / F.col("n_at_risk"))
    return (
        per_wait.withColumn("n_at_risk", at_risk)
        .withColumn("answered_share", 1 - still_open.over(by_wait.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("n_answered") > 0)
        .select("channel", "hours", "n_at_risk", "n_answered", "answered_share")
    )
