"""Refreshing thread results: what a batch touches, and that any split of the messages ends in the same state.

All messages here are made up for the tests.
"""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from replyscope.config import Marker, Rules
from replyscope.operators import refresh
from replyscope.operators.refresh import STATE_TABLES, build_state, refresh_threads, touched_conversations, unanswered_report
from replyscope.operators.store import message_store
from replyscope.session import materialize

MESSAGE = (
    "id long, seq long, user struct<id: long>, created_at string, text string, lang string, in_reply_to_status_id long, "
    "in_reply_to_user_id long, favorited boolean, favorite_count long, retweeted boolean, retweet_count long, "
    "possibly_sensitive boolean"
)
EXPORT = "row_no long, export_file string, article_url string, author string, content string"
BRAND = 1


@pytest.fixture
def rules():
    return Rules(thread_brand_ids=(BRAND,), thread_brand_names=("brand",), wall_page_id=None, wall_support_id=None)


def message(i, parent=None, user=50, seq=None, text=None):
    time = f"2024-01-01 {i // 60 % 24:02d}:{i % 60:02d}:00"
    return (i, seq or i, (user,), time, text or f"text {i}", "en", parent, None, False, 0, False, 0, None)


def listing(ids, brand_ids):
    return [(n, "f", f"http://x/{i}", "brand" if i in brand_ids else "someone", None) for n, i in enumerate(ids)]


def tables(state):
    return {name: sorted(map(repr, map(lambda r: sorted(r.asDict().items()), getattr(state, name).collect()))) for name in STATE_TABLES}


def test_only_conversations_of_the_batch_are_touched(spark, rules):
    # 10 <- 11 <- 12 is complete; 21 and 22 both wait for 20; 30 stands alone.
    rows = [message(10), message(11, 10, BRAND), message(12, 11), message(21, 20), message(22, 20, BRAND), message(30)]
    export = spark.createDataFrame(listing([11, 12, 21, 22, 30], {11, 22}), EXPORT)
    dead = spark.createDataFrame([], "id long")
    state = build_state(message_store(spark.createDataFrame(rows, MESSAGE)), export, dead, rules)
    assert {r.id: r.conversation for r in state.store.collect()} == {10: 10, 11: 10, 12: 10, 21: 20, 22: 20, 30: 30}
    assert {r.id for r in state.store.where("unanswered").collect()} == {12, 21, 30}

    def touched(*batch):
        names = {r[0] for r in touched_conversations(state.store, spark.createDataFrame(batch, MESSAGE)).collect()}
        return names & {10, 20, 30}

    assert touched(message(20)) == {20}  # the parent that two replies wait for
    assert touched(message(23, 20)) == {20}  # another reply to it
    assert touched(message(12, 11, seq=99)) == {10}  # a new copy
    assert touched(message(40, 12)) == {10}
    assert touched(message(20, 30)) == {20, 30}  # joins two conversations
    assert touched(message(50), message(51, 50)) == set()

    after = refresh_threads(state, spark.createDataFrame([message(20)], MESSAGE), export, dead, rules)
    assert [(r.user_tweet_id, r.support_tweet_id) for r in after.interactions.collect() if r.user_tweet_id == 20] == [(20, 22)]
    assert sorted(r.post_id for r in unanswered_report(after.store).collect()) == ["12", "21", "30"]


def test_conversations_that_start_in_the_batch_are_not_looked_up(spark, rules):
    """Only stored conversations are named, so the names stay few however large the batch is."""
    stored_rows = spark.createDataFrame([(10, 10), (11, 10), (21, 20)], "id long, conversation long")
    batch = [message(i, i - 1 if i % 2 else None) for i in range(100, 160)]
    for more, names in (([], set()), ([message(12, 11)], {10}), ([message(20)], {20})):
        touched = touched_conversations(stored_rows, spark.createDataFrame(batch + more, MESSAGE))
        assert {r.conversation for r in touched.collect()} == names


def test_rows_of_other_conversations_are_not_computed_again(spark, rules):
    rows = [message(10), message(11, 10, BRAND), message(30), message(31, 30, BRAND)]
    export = spark.createDataFrame(listing([11, 31], {11, 31}), EXPORT)
    dead = spark.createDataFrame([], "id long")
    state = build_state(message_store(spark.createDataFrame(rows, MESSAGE)), export, dead, rules)
    # A mark that no computation gives shows which stored rows are carried over.
    marked = state.interactions.selectExpr("* EXCEPT (support_gos)", "-1D AS support_gos")
    state = type(state)(state.store, state.roles, materialize(marked))
    after = refresh_threads(state, spark.createDataFrame([message(32, 31)], MESSAGE), export, dead, rules)
    assert {r.user_tweet_id: r.support_gos for r in after.interactions.collect()} == {10: -1.0, 30: 0.0}


def test_any_split_ends_in_the_same_state(spark, rules):
    rng = random.Random(12)
    rows = []
    for i in range(100, 220):
        parent = rng.choice([None, *range(max(95, i - 12), i)])
        rows.append(message(i, parent, rng.choice([BRAND, 50, 51])))
    rows = [r for r in rows if r[0] % 11]  # some parents never arrive
    rows += [message(r[0], r[6], r[2][0], 1000 + r[0], "changed") for r in rng.sample(rows, 15)]
    brand = {r[0] for r in rows if r[2][0] == BRAND}
    listed = rng.sample([r[0] for r in rows], 80)
    export = spark.createDataFrame(listing(listed, brand), EXPORT)
    dead = spark.createDataFrame([(110,), (150,), (listed[0],)], "id long")
    whole = tables(build_state(message_store(spark.createDataFrame(rows, MESSAGE)), export, dead, rules))
    assert whole["interactions"]
    order = sorted(rows, key=lambda r: (r[1] >= 1000, rng.random()))  # later copies come later, all else in any order
    state = build_state(message_store(spark.createDataFrame(order[:60], MESSAGE)), export, dead, rules)
    for batch in (order[60:100], order[100:], order[100:]):  # the last batch comes twice
        state = refresh_threads(state, spark.createDataFrame(batch, MESSAGE), export, dead, rules)
        state = type(state)(*(materialize(getattr(state, name)) for name in STATE_TABLES))
    assert tables(state) == whole


def test_texts_are_looked_up_once_for_both_kinds_of_records(spark, rules, monkeypatch):
    """First-touch and support records come from one report over the stored texts."""
    reported = []

    def report(pairs, *args, real=refresh.thread_ops.thread_report, **kwargs):
        reported.append(sorted(tuple(r) for r in pairs.select("post_key", "reply_id", "gos_type").collect()))
        return real(pairs, *args, **kwargs)

    monkeypatch.setattr(refresh.thread_ops, "thread_report", report)
    signed = replace(rules, markers=(Marker("thread", "is_support", "signed", True),))
    rows = [message(10), (11, 11, (BRAND,), "2024-01-01 01:00:00", "signed", "en", 10, None, False, 0, False, 0, None)]
    store = materialize(message_store(spark.createDataFrame(rows, MESSAGE)))
    state = build_state(store, spark.createDataFrame(listing([11], [11]), EXPORT), spark.createDataFrame([], "id long"), signed)
    assert reported == [[(10, 11, "first_touch"), (10, 11, "support")]]
    found = {(r.gos_type, r.user_tweet_text, r.support_tweet_text) for r in state.interactions.collect()}
    assert found == {("first_touch", "text 10", "signed"), ("support", "text 10", "signed")}
