"""Hand-traced thread and wall cases on small tables the test builds.

All rows here are made up for the test. ``C`` is a customer message, ``B`` a
plain brand message and ``S`` a brand message carrying a support marker.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from replyscope.plans import thread_jobs, wall_jobs

BRAND = 1000001
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

# case number -> (messages "id kind minute parent", export seed order, tombstoned ids)
THREAD_CASES = {
    1: ("1C0 2B90<1", [2], []),
    2: ("1C0 2S30<1", [2], []),
    3: ("1C0 2C60<1 3B120<2", [3], []),
    4: ("1C0 2B60<1 3C120<2 4S180<3", [2, 4], []),
    5: ("1C0 2B60<1 3C120<2 4S180<3", [4, 2], []),
    6: ("1C0 2B60<1 3B120<1", [3, 2], []),
    7: ("1B0 2C60<1 3B180<2", [1, 3], []),
    8: ("1S0 2C60<1 3B180<2", [1, 3], []),
    9: ("2C60<1 3B120<2", [3], [1]),
    10: ("2B60<1 3C120<2 4B180<3", [2, 4], [1]),
    11: ("1C0 2B60<1 3C90<2", [2], []),
    12: ("1B0 2C10", [1], []),
}

EXPECTED_TOUCH = {1: (1, 1.5), 2: (1, 0.5), 3: (2, 1.0), 4: (1, 1.0), 5: (1, 1.0), 6: (1, 2.0),
                  7: (2, 2.0), 8: (2, -1.0), 9: (2, 1.0), 10: (3, -1.0), 11: (1, 1.0)}
EXPECTED_SUPPORT = {2: (1, 0.5), 5: (1, 3.0), 8: (2, -1.0)}
EXPECTED_UNANSWERED = {(11, 3), (12, 2)}


def _mid(case, n):
    return 1_170_000_000_000_000_000 + case * 100 + n


def _parse(spec):
    """``"2B90<1"`` -> ``(2, "B", 90, 1)``: message 2, role B, minute 90, replying to message 1."""
    out = []
    for token in spec.split():
        n, kind, minute, parent = re.fullmatch(r"(\d+)([CBS])(\d+)(?:<(\d+))?", token).groups()
        out.append((int(n), kind, int(minute), int(parent) if parent else None))
    return out


def _build_thread_tables(spark, folder):
    msgs, export, dead = [], [], []
    row_no = 0
    for case, (spec, seeds, tomb) in THREAD_CASES.items():
        for n, kind, minute, parent in _parse(spec):
            brand = kind in "BS"
            text = {"C": "my app is broken", "B": "thanks for writing", "S": "please send a DM ^AAS"}[kind]
            created = (T0 + dt.timedelta(days=case, minutes=minute)).strftime("%a %b %d %H:%M:%S +0000 %Y")
            msgs.append((_mid(case, n), case * 100 + n, T0, created, text,
                         _mid(case, parent) if parent else None,
                         {"id": BRAND if brand else 5000 + case, "screen_name": "BrandCare" if brand else f"cust{case}"}))
        for n in seeds:
            row_no += 1
            export.append((row_no, "e.csv", f"http://x/BrandCare/status/{_mid(case, n)}", "BrandCare", "t"))
        for n, kind, _, _ in _parse(spec):
            if kind == "C":
                row_no += 1
                export.append((row_no, "e.csv", f"https://x/cust/status/{_mid(case, n)}?s=20", "cust", "t"))
                row_no += 1
                export.append((row_no, "e.csv", f"https://x/cust/status/{_mid(case, n)}", "cust", "t"))
        dead += [(_mid(case, n), T0) for n in tomb]
    tm_schema = ("id bigint, seq bigint, fetched_at timestamp, created_at string, text string, "
                 "in_reply_to_status_id bigint, user struct<id:bigint,screen_name:string>")
    tm = spark.createDataFrame(msgs, tm_schema)
    for c, t in (("lang", "string"), ("favorited", "boolean"), ("retweeted", "boolean"),
                 ("favorite_count", "bigint"), ("retweet_count", "bigint"), ("possibly_sensitive", "boolean"),
                 ("in_reply_to_user_id", "bigint")):
        tm = tm.withColumn(c, F.lit(None).cast(t))
    tm.write.parquet(f"{folder}/thread_messages.parquet")
    spark.createDataFrame(export, "row_no bigint, export_file string, article_url string, author string, content string") \
        .write.parquet(f"{folder}/listening_export.parquet")
    spark.createDataFrame(dead or [(0, T0)], "id bigint, noted_at timestamp").write.parquet(f"{folder}/tombstones.parquet")
    _config(spark, folder)


def _config(spark, folder):
    spark.createDataFrame(
        [(BRAND, "thread", "BrandCare", "brand"), (100, "wall", "Brand", "page"), (900, "wall", "Brand Support", "support")],
        "account_id bigint, channel string, screen_name string, role string",
    ).write.parquet(f"{folder}/brand_accounts.parquet")
    spark.createDataFrame(
        [(1, "thread", "is_support", "^AAS", False), (2, "thread", "agent_a", "^AA", False),
         (3, "thread", "escalated", "^AAS", False), (4, "wall", "agent_a", "^AAS", False),
         (5, "wall", "escalated", "#BrandSupport", True), (6, "wall", "care_team", "Brand Customer Care", True)],
        "rule_no bigint, channel string, use string, pattern string, case_sensitive boolean",
    ).write.parquet(f"{folder}/marker_rules.parquet")


@pytest.fixture(scope="module")
def thread_base(spark):
    folder = tempfile.mkdtemp(prefix="replyscope-threads-")
    _build_thread_tables(spark, folder)
    return folder


def _by_case(rows):
    return {(int(r["post_id"]) % 100_000) // 100: (int(r["post_id"]) % 100, r["gos"]) for r in rows}


def test_first_touch_cases(spark, thread_base):
    assert _by_case(thread_jobs.thread_first_touch(spark, thread_base).collect()) == EXPECTED_TOUCH


def test_first_support_cases(spark, thread_base):
    assert _by_case(thread_jobs.thread_first_support(spark, thread_base).collect()) == EXPECTED_SUPPORT


def test_unanswered_cases(spark, thread_base):
    got = {((int(r["post_id"]) % 100_000) // 100, int(r["post_id"]) % 100)
           for r in thread_jobs.thread_unanswered(spark, thread_base).collect()}
    assert got == EXPECTED_UNANSWERED


def test_exchange_times_escalation(spark, thread_base):
    got = {(int(r["post_id"]) % 100_000) // 100 * 100 + int(r["post_id"]) % 100: r["gos"]
           for r in thread_jobs.thread_exchange_times(spark, thread_base).collect()}
    assert got[401] == 1.0 and got[403] == 1.0 and got[501] == 1.0 and got[503] == 1.0


def test_export_tails_with_query_string_give_null_ids(spark, thread_base):
    seeds = thread_jobs.export_seeds(spark, thread_base).collect()
    customers = [r for r in seeds if not r["is_seed"]]
    # Every customer message is listed twice: once with a "?s=20" tail (no id) and once plainly.
    assert sum(r["message_id"] is None for r in customers) == len(customers) // 2
    assert all(r["message_id"] is not None for r in seeds if r["is_seed"])


# Wall cases: every post at 10:00; page '100', support account '900'.
WALL_POST = dt.datetime(2024, 1, 10, 10, 0, 0)


@pytest.fixture(scope="module")
def wall_base(spark):
    folder = tempfile.mkdtemp(prefix="replyscope-wall-")
    h = lambda hours, minutes=0, seconds=0: WALL_POST + dt.timedelta(hours=hours, minutes=minutes, seconds=seconds)
    posts = [
        ("100_1", "100", "u1", WALL_POST, "help"),
        ("100_2", "100", "u2", WALL_POST, "help"),
        ("100_3", "100", "u3", WALL_POST, "help"),
        ("100_4", "100", "u4", WALL_POST, "help"),
        ("100_5", "100", "u5", WALL_POST, "help"),
        ("100_6", "100", "100", WALL_POST, "news from the page"),
        ("100_7", "100", "900", WALL_POST, "support account post"),
        ("100_8", "100", "u8", WALL_POST, "help"),
        ("100_9", "100", "u9", WALL_POST, "same second A"),
        ("100_10", "100", "u10", WALL_POST, "same second B"),
        ("7", "100", "u11", WALL_POST, None),
    ]
    comments = [
        ("c1", "100_1", "100", "100", h(1, 59, 59), "here to help"),
        ("c2a", "100_2", "100", "100", h(0, 30), "looking"),
        ("c2b", "100_2", "100", "100", h(3), "fixed #BrandSupport"),
        ("c3", "100_3", "100", "900", h(2), "unmarked support reply"),
        ("c4", "100_4", "100", "100", h(1), "see #brandsupport"),
        ("c5", "100_5", "100", "u99", h(1), "me too"),
        ("c8", "100_8", "100", "100", dt.datetime(2024, 4, 1), "late answer"),
        ("c9", "100_9", "100", "100", h(1), "a"),
        ("c10", "100_10", "100", "100", h(2), "b"),
        ("cnull", None, "100", "100", h(1), "orphan"),
        ("c7", "7", "100", "100", h(1), "answer on a post without page prefix"),
    ]
    spark.createDataFrame(posts, "post_id string, page_id string, from_user_id string, posted_at timestamp, message string") \
        .write.parquet(f"{folder}/wall_posts.parquet")
    spark.createDataFrame(
        comments, "comment_id string, parent_post_id string, page_id string, from_user_id string, commented_at timestamp, message string"
    ).write.parquet(f"{folder}/wall_comments.parquet")
    _config(spark, folder)
    return folder


def test_wall_cases(spark, wall_base):
    touch = {r["post_id"]: r["gos"] for r in wall_jobs.wall_first_touch(spark, wall_base).collect()}
    support = {r["post_id"]: r for r in wall_jobs.wall_first_support(spark, wall_base).collect()}
    unanswered = {r["post_id"] for r in wall_jobs.wall_unanswered(spark, wall_base).collect()}
    posts = {r["post_id"]: r for r in wall_jobs.wall_customer_posts(spark, wall_base).collect()}
    assert touch["100_1"] == 1 and "100_1" not in support
    assert touch["100_2"] == 0 and support["100_2"]["gos"] == 3
    assert touch["100_3"] == 2 and support["100_3"]["gos"] == 2
    assert all(support["100_3"][f] == "N" for f in ("agent_a", "agent_b", "escalated", "care_team"))
    assert "100_4" in touch and "100_4" not in support
    assert "100_5" in unanswered and "100_5" not in touch
    assert "100_6" not in posts and "100_6" not in touch and "100_6" not in unanswered
    assert "100_7" in posts
    assert "100_8" in touch and "100_8" in unanswered
    assert touch["100_9"] == 1 and touch["100_10"] == 2
    assert posts["7"]["post_url"] is None and posts["7"]["post_text"] is None
    assert posts["100_1"]["post_url"] == "https://wall.example.com/permalink.php?id=100&v=wall&story_fbid=1"
