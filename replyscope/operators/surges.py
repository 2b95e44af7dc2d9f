"""Words that suddenly many more customers use than in the weeks before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replyscope.operators.suggestions import message_words

DAYS_BEFORE = 28
LEAST_SCORE = 3.0


def word_surges(messages: DataFrame, first: date, last: date, least: float = LEAST_SCORE) -> DataFrame:
    """Words whose number of customers on a UTC day stands out: ``(channel, day, word, n_customers, expected, score)``.

    ``messages`` has ``channel``, ``customer``, ``at`` and ``text``; rows without one of the last three
    are left out. A customer counts once a day, however often they write. ``expected`` is the mean daily
    number over the 28 days before, and ``score`` the excess over it divided by ``sqrt(expected + 1)``.
    Days from ``first`` to ``last`` are judged; earlier messages only tell what is usual.
    """
    said = messages.where(F.col("customer").isNotNull() & F.col("at").isNotNull()).select(
        "channel", F.to_date("at").alias("day"), "customer", F.explode(message_words("text")).alias("word")
    )
    # Customers are made distinct first: a word that everybody uses is spread over all tasks until it is a number.
    daily = said.where(F.col("day").between(F.date_sub(F.lit(first), DAYS_BEFORE), F.lit(last))).distinct()
    daily = daily.groupBy("channel", "word", "day").agg(F.count("*").alias("n_customers"))
    # One row per day and word, so even the most frequent word has few rows here.
    before = Window.partitionBy("channel", "word").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    expected = F.coalesce(F.sum("n_customers").over(before), F.lit(0)) / F.lit(float(DAYS_BEFORE))
    score = (F.col("n_customers") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
    scored = daily.withColumn("expected", expected).withColumn("score", score)
    return scored.where((F.col("day") >= F.lit(first)) & (F.col("score") >= F.lit(least))).select(
        "channel", "day", "word", "n_customers", "expected", "score"
    )
