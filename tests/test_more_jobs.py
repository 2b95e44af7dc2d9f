"""More jobs agree with the reference SQL: store views, fetch bookkeeping and summaries."""

from __future__ import annotations

import pytest

from replyscope.plans import ingest_jobs, summary_jobs, thread_jobs, thread_sql, wall_jobs, summary_sql
from tests.oracle import assert_same_rows

CASES = [
    (thread_jobs.archive_first_seen, thread_sql.ARCHIVE_FIRST_SEEN_SQL),
    (thread_jobs.message_permalinks, thread_sql.MESSAGE_PERMALINKS_SQL),
    (thread_jobs.report_dates, thread_sql.REPORT_DATES_SQL),
    (thread_jobs.timestamp_normalize, thread_sql.TIMESTAMP_NORMALIZE_SQL),
    (thread_jobs.reply_tags, thread_sql.REPLY_TAGS_SQL),
    (thread_jobs.export_lookup, thread_sql.EXPORT_LOOKUP_SQL),
    (thread_jobs.hydrated_messages, thread_sql.HYDRATED_MESSAGES_SQL),
    (thread_jobs.conversation_sizes, thread_sql.CONVERSATION_SIZES_SQL),
    (thread_jobs.account_store, thread_sql.ACCOUNT_STORE_SQL),
    (ingest_jobs.fetch_worklist, thread_sql.FETCH_WORKLIST_SQL),
    (ingest_jobs.fetch_triage, thread_sql.FETCH_TRIAGE_SQL),
    (summary_jobs.channel_first_touch, summary_sql.CHANNEL_FIRST_TOUCH_SQL),
    (summary_jobs.daily_response_summary, summary_sql.DAILY_RESPONSE_SUMMARY_SQL),
    (summary_jobs.unanswered_backlog_daily, summary_sql.UNANSWERED_BACKLOG_DAILY_SQL),
    (summary_jobs.agent_attribution, summary_sql.AGENT_ATTRIBUTION_SQL),
    (wall_jobs.wall_daily_summary, summary_sql.WALL_DAILY_SUMMARY_SQL),
    (summary_jobs.agent_daily_load, summary_sql.AGENT_DAILY_LOAD_SQL),
    (summary_jobs.service_level_daily, summary_sql.SERVICE_LEVEL_DAILY_SQL),
    (summary_jobs.hourly_load_profile, summary_sql.HOURLY_LOAD_PROFILE_SQL),
    (summary_jobs.repeat_contacts, summary_sql.REPEAT_CONTACTS_SQL),
    (summary_jobs.open_queue_hourly, summary_sql.OPEN_QUEUE_HOURLY_SQL),
    (summary_jobs.answer_curve, summary_sql.ANSWER_CURVE_SQL),
    (summary_jobs.customer_cases, summary_sql.CUSTOMER_CASES_SQL),
    (summary_jobs.word_surges, summary_sql.WORD_SURGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base), base, sql)
