"""Customer cases: messages between one customer and the brand that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replyscope.config import Rules
from replyscope.operators.roles import is_brand_author

# A longer silence than this ends a case. It must be at least a day.
CASE_GAP_DAYS = 7


def customer_cases(store: DataFrame, rules: Rules, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """One row per case: its customer, first and last time, messages of each side, agents, and who wrote last.

    A contact is a customer's message or a brand message addressed to the customer. Messages
    without a time or a known customer are left out.

    Contacts of one day always belong together, so they are added up per customer and day
    first. The window that finds the gaps then holds one row per active day, however much a
    customer writes.
    """
    by_brand = is_brand_author(rules)
    contacts = (
        store.where(F.col("created_ts").isNotNull())
        .select(
            "id",
            "created_ts",
            by_brand.alias("by_brand"),
            F.when(by_brand, F.col("user_id")).alias("agent"),
            F.when(by_brand, F.col("in_reply_to_user_id")).otherwise(F.col("user_id")).alias("customer"),
        )
        .where(F.col("customer").isNotNull() & ~is_brand_author(rules, "customer"))
    )
    days = contacts.groupBy("customer", F.to_date("created_ts").alias("day")).agg(
        F.min("created_ts").alias("opened_at"),
        F.max("created_ts").alias("last_at"),
        F.count_if(~F.col("by_brand")).alias("n_customer"),
        F.count_if("by_brand").alias("n_brand"),
        F.collect_set("agent").alias("agents"),
        F.max(F.struct("created_ts", "id", "by_brand")).alias("last"),
    )
    by_day = Window.partitionBy("customer").orderBy("day")
    silence_ends = F.lag("last_at").over(by_day) + F.make_dt_interval(F.lit(gap_days))
    opens = F.coalesce(F.col("opened_at") > silence_ends, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("case_no", F.sum("opens").over(by_day))
    return (
        numbered.groupBy("customer", "case_no")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_customer").alias("n_customer"),
            F.sum("n_brand").alias("n_brand"),
            F.size(F.array_distinct(F.flatten(F.collect_set("agents")))).cast("long").alias("n_agents"),
            F.max("last").alias("last"),
        )
        .select(
            F.col("customer").alias("user_id"), "opened_at", "last_at", "n_customer", "n_brand", "n_agents",
            F.col("last.by_brand").alias("brand_last"),
        )
    )
