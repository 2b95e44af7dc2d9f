"""Numbering rows by their place in a global order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replyscope.session import materialize


def numbered(rows: DataFrame, *order: Column | str, name: str = "place") -> DataFrame:
    """``rows`` with their place in ``order``, from 1 without gaps.

    Spark sorts the rows into ranges; each range then needs to know only how many rows lie before
    it. ``order`` must tell all rows apart, or the places of equal ones are arbitrary.
    """
    sorted_rows = rows.orderBy(*order).select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")
    )
    # Stored, so that ranges and positions are the same ones in both uses below.
    sorted_rows = materialize(sorted_rows)
    # One row per range: the window never sees the rows themselves.
    parts = sorted_rows.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return sorted_rows.join(parts, "part").select(
        "row.*", (F.col("before") + F.col("at") - F.col("first") + 1).cast("long").alias(name)
    )
