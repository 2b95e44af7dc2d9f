"""Configuration of any size, report bounds in UTC, exact CSV values and strict archive lines."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from replyscope.config import load_rules
from replyscope.operators.chains import parent_links
from replyscope.operators.summaries import distinct_customers, first_contact_resolution
from replyscope.operators.wall import customer_posts
from replyscope.sources.archive import archive_ingest, field_presence
from replyscope.sources.sinks import read_report_csv, write_report_csv


def test_many_configuration_rows_are_read(spark):
    accounts = spark.range(10_001).select(
        F.col("id").alias("account_id"), F.lit("thread").alias("channel"), F.concat(F.lit("b"), "id").alias("screen_name"),
        F.lit("brand").alias("role"),
    )
    assert len(load_rules(accounts.union(accounts)).thread_brand_ids) == 10_001


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_report_window_is_utc_wherever_the_job_starts(spark, new_york):
    accounts = spark.createDataFrame([(1, "wall", "p", "page")], "account_id long, channel string, screen_name string, role string")
    posts = spark.createDataFrame(
        [("1_1", "2014-09-30 23:59:59"), ("1_2", "2014-10-01 00:00:00"), ("1_3", "2015-01-01 00:00:00"), ("1_4", "2015-01-01 00:00:01")],
        "post_id string, t string",
    ).select("post_id", F.lit("1").alias("page_id"), F.lit("9").alias("from_user_id"), F.to_timestamp("t").alias("posted_at"), F.lit("m").alias("message"))
    for run_time in (datetime(2015, 1, 1), datetime(2015, 1, 1, tzinfo=UTC)):
        kept = customer_posts(posts, load_rules(accounts, None, run_time))
        assert sorted(r.post_id for r in kept.collect()) == ["1_2", "1_3"]


def test_csv_keeps_nulls_and_empty_texts_apart(spark, tmp_path):
    rows = [("1", None, None), ("2", "", 0.25), ("3", 'a "b",\nc ', -1.0)]
    write_report_csv(spark.createDataFrame(rows, "id string, text string, gos double"), str(tmp_path / "r"))
    got = read_report_csv(spark, str(tmp_path / "r"), ["id", "text", "gos"]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [("1", None, None), ("2", "", "0.3"), ("3", 'a "b",\nc ', "-1.0")]


def test_archive_lines_hold_one_object_each(spark):
    lines = ['{"id":1,"text":"a"}', ' {"id":2} ', '{"id":3} x', '{"id":4}{"id":5}', '{"id":6},{"id":7}', '{"id":8}],[3', '{"id":9}}',
             '{"id":10,"text":"a","text":"b"}', "[1]", "3", "", '{"id":11']
    table = spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_no long, source_file string, line string")
    messages, quarantine = archive_ingest(table)
    assert {r.id: r.text for r in messages.collect()} == {1: "a", 2: None, 10: "b"}
    assert quarantine.count() == len(lines) - 3
    assert {(r.key, r.n) for r in field_presence(table).collect()} == {("id", 3), ("text", 2)}


def test_roots_and_popular_parents_keep_their_links(spark):
    store = spark.range(1000).select(
        "id", F.when(F.col("id") % 10 >= 6, F.lit(0)).when(F.col("id") == 5, F.lit(7000)).when(F.col("id") == 4, F.lit(8000)).cast("long").alias("in_reply_to_status_id")
    )
    links = parent_links(store, spark.createDataFrame([(7000,), (7000,)], "id long"))
    assert {(r["up"], r["end"], r["count"]) for r in links.groupBy("up", "end").count().collect()} == {
        (None, "root", 598), (0, None, 400), (None, "dead", 1), (None, "missing", 1),
    }


def test_customers_are_counted_exactly(spark):
    rows = [(date(2024, 1, 1), i % 777) for i in range(5000)] + [(date(2024, 1, 2), None), (date(2024, 1, 2), 5)]
    got = distinct_customers(spark.createDataFrame(rows, "day date, user_id long")).collect()
    assert {tuple(r) for r in got} == {(date(2024, 1, 1), 5000, 777), (date(2024, 1, 2), 2, 1)}


def test_first_contact_resolution_by_hand(spark):
    t = lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC)
    rows = [
        ("wall", "a", "x", t("2024-01-01 10:00:00"), "Y", "N"),  # back exactly 7 days later
        ("wall", "b", "x", t("2024-01-08 10:00:00"), "Y", "Y"),  # back the same day, without a flag
        ("wall", "c", "x", t("2024-01-08 11:00:00"), "N", "N"),
        ("wall", "d", "y", t("2024-01-01 10:00:00"), "Y", "N"),  # at the same time is not later
        ("wall", "e", "y", t("2024-01-01 10:00:00"), "Y", "N"),
        ("wall", "f", "y", t("2024-01-08 10:00:01"), "N", "N"),  # one second too late
        ("wall", "g", None, t("2024-01-01 10:00:00"), "Y", "N"),
        ("thread", "h", "x", t("2024-01-08 09:00:00"), "Y", "N"),  # another channel
        ("wall", "i", "x", None, "Y", "N"),
    ]
    table = spark.createDataFrame(rows, "channel string, post_id string, customer string, post_ts timestamp, agent_a string, agent_b string")
    table = table.withColumns({"escalated": F.lit("N"), "care_team": F.lit("N")})
    assert {tuple(r) for r in first_contact_resolution(table).collect()} == {
        ("wall", date(2024, 1, 1), "agent_a", 4, 3, 0.75), ("wall", date(2024, 1, 8), "agent_a", 1, 0, 0.0),
        ("wall", date(2024, 1, 8), "agent_b", 1, 0, 0.0), ("thread", date(2024, 1, 8), "agent_a", 1, 1, 1.0),
    }
