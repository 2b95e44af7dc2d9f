"""Readers for the stored tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyscope.session import ensure_utc

TABLES = (
    "thread_messages",
    "accounts",
    "listening_export",
    "tombstones",
    "fetch_log",
    "archive_lines",
    "wall_posts",
    "wall_comments",
    "brand_accounts",
    "marker_rules",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections applied later reach the Parquet scan.

    Stored times are instants; the jobs read and render them in UTC.
    """
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))
