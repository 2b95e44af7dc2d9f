"""Report runs on wall posts and comments made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from replyscope.config import Rules
from replyscope.plans import report_updates
from replyscope.plans.report_updates import report_changes, update_reports
from replyscope.sources.sinks import read_latest
from replyscope.sources.tables import read_table

POSTS = "post_id string, page_id string, from_user_id string, posted_at timestamp, message string"
COMMENTS = "comment_id string, parent_post_id string, page_id string, from_user_id string, commented_at timestamp, message string"
RULES = Rules(thread_brand_ids=(1,), thread_brand_names=("brand",), wall_page_id="9", wall_support_id="8")


def _changes(spark, folder):
    return sorted(tuple(r) for r in report_changes(spark, folder).collect())


def test_runs_build_on_each_other_and_survive_a_broken_one(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    # No thread messages: this test is about the wall.
    none = {n: read_table(spark, sf0001, n).limit(0) for n in ("listening_export", "thread_messages", "tombstones")}
    post = lambda n: (f"9_{n}", "9", "c", datetime(2024, 1, 1, 10), "help")
    comment = lambda n, hour: (f"k{n}{hour}", f"9_{n}", "9", "9", datetime(2024, 1, 1, hour), "hi")

    def run(posts, comments):
        return update_reports(
            spark, folder, RULES, **none,
            wall_posts=spark.createDataFrame(posts, POSTS), wall_comments=spark.createDataFrame(comments, COMMENTS),
        )

    assert run([post(1), post(2)], [comment(2, 15)]) == 0
    assert _changes(spark, folder) == [
        ("wall_customer_posts", "9_1", "added", None, None), ("wall_customer_posts", "9_2", "added", None, None),
        ("wall_first_touch", "9_2", "added", None, 5.0), ("wall_unanswered", "9_1", "added", None, None),
    ]

    def fail(*args):
        raise OSError("lost connection")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(report_updates, "all_reports", fail)
        run([post(3)], [])

    # The broken run's post arrives again; the first post gets a reply, the second an earlier one.
    later = [post(3), post(2)], [comment(1, 11), comment(2, 12), comment(2, 15)]
    assert run(*later) == 1
    want = [
        ("wall_customer_posts", "9_3", "added", None, None), ("wall_first_touch", "9_1", "added", None, 1.0),
        ("wall_first_touch", "9_2", "changed", 5.0, 2.0), ("wall_unanswered", "9_1", "removed", None, None),
        ("wall_unanswered", "9_3", "added", None, None),
    ]
    assert _changes(spark, folder) == want
    assert run(*later) == 2 and _changes(spark, folder) == []
    assert read_latest(spark, f"{folder}/wall_customer_posts").count() == 3
