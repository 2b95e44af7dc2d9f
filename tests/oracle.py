"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "thread_messages", "accounts", "listening_export", "tombstones", "fetch_log", "archive_lines",
    "wall_posts", "wall_comments", "brand_accounts", "marker_rules",
)


def duckdb_query(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    """Normalise a value so that Spark and DuckDB renderings of the same value compare equal."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def assert_same_rows(spark_df, base: str, sql: str) -> int:
    """Assert the Spark DataFrame and the DuckDB query give the same multiset of rows."""
    cols, want_rows = duckdb_query(base, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = spark_rows(spark_df)
    want = Counter(tuple(norm(v) for v in r) for r in want_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(got.values())
