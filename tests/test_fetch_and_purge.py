"""Fetch bookkeeping and the purge of dead messages, on rows made up for the test and against reference SQL."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from replyscope.operators import fetch as fetch_ops
from replyscope.operators.places import numbered
from replyscope.operators.purge import purge_dead_content
from replyscope.plans import ingest_jobs, thread_sql
from replyscope.sources.sinks import read_latest
from tests.oracle import assert_same_rows

LINK = "http://chirp.example.com/ann/status/"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_places_have_no_gaps_over_many_ranges(spark):
    rows = spark.range(5000, numPartitions=7).select("id", (F.col("id") % 10).alias("n"))
    want = sorted(((i % 10, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    got = numbered(rows, F.desc("n"), "id").orderBy("place").collect()
    assert [(r.n, r.id, r.place) for r in got] == [(n, i, at) for at, (n, i) in enumerate(want, 1)]
    assert numbered(rows.limit(0), "id").isEmpty()


def test_latest_lookup_decides_what_is_dead(spark):
    log = spark.createDataFrame(
        [(1, 1, 34), (1, 2, None), (2, 3, None), (2, 4, 179), (3, 5, 88), (4, 6, 63), (5, 7, 500)],
        "id long, seq long, error_code int",
    )
    tombstones = spark.createDataFrame([(4,), (9,), (9,), (None,)], "id long")
    merged = fetch_ops.merge_tombstones(tombstones, fetch_ops.fetch_triage(log))
    assert _rows(merged) == [(2,), (4,), (9,)]
    assert _rows(fetch_ops.merge_tombstones(merged, fetch_ops.fetch_triage(log))) == [(2,), (4,), (9,)]


def test_backlog_counts_missing_messages_only(spark):
    work = spark.createDataFrame([(i, "missing") for i in range(360)] + [(900, "dead"), (901, "stored")], "id long, status string")
    assert _rows(fetch_ops.fetch_backlog(work)) == [(360, 0.5)]


def test_schedule_puts_what_holds_up_most_seeds_first(spark):
    # Seeds 11 and 12 hang below 10, whose parent 1 is missing; seed 2 itself is missing; 3 is dead by now.
    store = spark.createDataFrame([(10, 1), (11, 10), (12, 10), (20, 3), (21, 4)], "id long, in_reply_to_status_id long")
    tops = spark.createDataFrame(
        [(10, 10, "missing"), (11, 10, "missing"), (12, 10, "missing"), (20, 20, "missing"), (21, 21, "missing")],
        "id long, top_id long, top_end string",
    )
    seeds = spark.createDataFrame([(11,), (12,), (12,), (20,)], "seed_id long")
    export = spark.createDataFrame([(2, True), (2, True), (11, True), (4, False), (None, True)], "message_id long, is_seed boolean")
    held_up = fetch_ops.held_up_seeds(seeds, export, tops, store)
    assert _rows(held_up) == [(1, 2), (2, 1), (3, 1)]
    work = spark.createDataFrame([(i, "missing") for i in (1, 2, 3, 4)] + [(10, "stored")], "id long, status string")
    triage = spark.createDataFrame([(3, "tombstone"), (4, "retry")], "id long, action string")
    plan = fetch_ops.fetch_schedule(work, triage, held_up, datetime(2024, 5, 1, tzinfo=UTC), lookups=2)
    seen = plan.select("id", "n_seeds", "place", F.date_format("fetch_at", "HH:mm"))
    assert _rows(seen) == [(1, 2, 1, "00:00"), (2, 1, 2, "00:00"), (4, 0, 3, "00:15")]


def test_purge_finds_every_record_of_a_dead_message(spark):
    messages = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, None, "d")], "seq long, id long, text string")
    lines = spark.createDataFrame(
        [(1, '{"id": 1, "text": "x"}'), (2, '{"id": "1"}'), (3, '{"id": 1'), (4, '{"id": 2}'), (5, None)], "line_no long, line string"
    )
    urls = [LINK + "1", LINK + "1?s=20", LINK + "1/", LINK + "12", LINK + "one", None]
    export = spark.createDataFrame(list(enumerate(urls, 1)), "row_no long, article_url string")
    dead = spark.createDataFrame([(1,), (1,), (7,), (None,)], "id long")
    tables = {"thread_messages": messages, "archive_lines": lines, "listening_export": export}
    parts = purge_dead_content(*tables.values(), dead)
    assert {n: _rows(p.deleted) for n, p in parts.items()} == {
        "thread_messages": [(1, 1, 2), (2, 1, 1)],
        "archive_lines": [(1, 1, 1)],
        "listening_export": [(1, 1, 1), (2, 1, 1), (3, 1, 1)],
    }
    assert {n: _rows(p.unreadable) for n, p in parts.items()} == {
        "thread_messages": [(4,)], "archive_lines": [(2,), (3,), (5,)], "listening_export": [(5,), (6,)],
    }
    for name, part in parts.items():
        assert part.kept.columns == tables[name].columns
        gone = sum(r.n_rows for r in part.deleted.collect())
        assert part.kept.count() == tables[name].count() - gone
    again = purge_dead_content(*[p.kept for p in parts.values()], dead)
    assert all(p.deleted.isEmpty() for p in again.values())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (ingest_jobs.fetch_schedule, thread_sql.FETCH_SCHEDULE_SQL),
        (ingest_jobs.dead_content_purge, thread_sql.DEAD_CONTENT_PURGE_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base), base, sql)


def test_purge_writes_the_tables_without_the_deleted_rows(spark, sf0001, tmp_path):
    log = ingest_jobs.dead_content_purge(spark, sf0001, str(tmp_path))
    gone = {r.source: r.n for r in log.groupBy("source").agg(F.sum("n_rows").alias("n")).collect()}
    assert gone
    for name in ("thread_messages", "archive_lines", "listening_export"):
        before = spark.read.parquet(f"{sf0001}/{name}.parquet")
        after = read_latest(spark, f"{tmp_path}/{name}")
        assert after.schema == before.schema and after.count() == before.count() - gone.get(name, 0)
