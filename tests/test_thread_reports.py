"""Thread-channel jobs agree with the reference SQL on the test tables."""

from __future__ import annotations

import pytest

from replyscope.plans import thread_jobs, thread_sql
from tests.oracle import assert_same_rows

CASES = [
    ("message_store", thread_sql.MESSAGE_STORE_SQL),
    ("message_roles", thread_sql.MESSAGE_ROLES_SQL),
    ("export_seeds", thread_sql.EXPORT_SEEDS_SQL),
    ("reply_chains", thread_sql.REPLY_CHAINS_SQL),
    ("thread_roles", thread_sql.THREAD_ROLES_SQL),
    ("thread_first_touch", thread_sql.THREAD_FIRST_TOUCH_SQL),
    ("thread_first_support", thread_sql.THREAD_FIRST_SUPPORT_SQL),
    ("thread_first_touch_clean", thread_sql.THREAD_FIRST_TOUCH_CLEAN_SQL),
    ("thread_first_touch_earliest_anchor", thread_sql.THREAD_FIRST_TOUCH_EARLIEST_ANCHOR_SQL),
    ("thread_first_touch_fastest", thread_sql.THREAD_FIRST_TOUCH_FASTEST_SQL),
    ("thread_unanswered", thread_sql.THREAD_UNANSWERED_SQL),
    ("thread_exchange_times", thread_sql.THREAD_EXCHANGE_TIMES_SQL),
    ("customer_run_heads", thread_sql.CUSTOMER_RUN_HEADS_SQL),
    ("conversation_roots", thread_sql.CONVERSATION_ROOTS_SQL),
    ("late_arrivals", thread_sql.LATE_ARRIVALS_SQL),
    ("brand_reply_mix", thread_sql.BRAND_REPLY_MIX_SQL),
    ("serial_dates", thread_sql.SERIAL_DATES_SQL),
    ("live_messages", thread_sql.LIVE_MESSAGES_SQL),
    ("load_summary", thread_sql.LOAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(thread_jobs, name)(spark, sf001)
    assert assert_same_rows(df, sf001, sql) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, name, sql):
    df = getattr(thread_jobs, name)(spark, odd)
    assert_same_rows(df, odd, sql)
