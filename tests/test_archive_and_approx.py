"""Archive parsing against a plain-Python parse, and approximate summaries against exact counts."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from replyscope.plans import ingest_jobs, summary_jobs, summary_sql, thread_sql
from tests.oracle import duckdb_query

REQUIRED = ("id", "created_at", "text", "lang", "source", "favorited", "retweeted", "truncated")


def _lines(base):
    return pq.read_table(os.path.join(base, "archive_lines.parquet")).to_pylist()


def _record(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _typed(value, kind):
    if kind == "int":
        return value if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63 else None
    return value if isinstance(value, str) else None


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_archive_ingest_matches_plain_parse(spark, base):
    latest = {}
    for row in _lines(base):
        rec = _record(row["line"])
        if rec is None or _typed(rec.get("id"), "int") is None:
            continue
        if rec["id"] not in latest or row["line_no"] > latest[rec["id"]][0]:
            latest[rec["id"]] = (row["line_no"], rec)
    want = set()
    for rid, (line_no, rec) in latest.items():
        user = rec.get("user") if isinstance(rec.get("user"), dict) else {}
        created = _typed(rec.get("created_at"), "str")
        try:
            ts = dt.datetime.strptime(created.strip(), "%a %b %d %H:%M:%S +0000 %Y") if created else None
        except ValueError:
            ts = None
        want.add((
            rid, _typed(user.get("id"), "int"), ts, _typed(rec.get("text"), "str"), _typed(rec.get("lang"), "str"),
            _typed(rec.get("source"), "str"), _typed(rec.get("in_reply_to_status_id"), "int"),
            _typed(rec.get("in_reply_to_user_id"), "int"), _typed(rec.get("favorite_count"), "int"),
            _typed(rec.get("retweet_count"), "int"), line_no,
        ))
    got = {tuple(r) for r in ingest_jobs.archive_ingest(spark, base).collect()}
    assert got == want


def test_field_presence_and_audit_match_plain_parse(spark, base):
    counts = Counter()
    records = [r for r in (_record(x["line"]) for x in _lines(base)) if r is not None]
    for rec in records:
        counts.update(("message", k) for k in rec)
        if isinstance(rec.get("user"), dict):
            counts.update(("user", k) for k in rec["user"])
    got = {(r["level"], r["key"]): r["n"] for r in ingest_jobs.field_presence(spark, base).collect()}
    assert got == dict(counts)
    audit = {r["key"]: (r["n"], r["total"], r["ok"]) for r in ingest_jobs.required_field_audit(spark, base).collect()}
    for key in REQUIRED:
        n = counts.get(("message", key), 0)
        assert audit[key] == (n, len(records), n == len(records))


def test_distinct_customers_within_tolerance(spark, base):
    _, rows = duckdb_query(base, thread_sql.MESSAGE_ROLES_SQL.replace(
        "SELECT id, user_id, role, role <> 'customer' AS is_brand FROM roles",
        "SELECT CAST(s.created_ts AS DATE) AS day, count(*) AS n, count(DISTINCT s.user_id) AS c "
        "FROM store s JOIN roles r USING (id) WHERE r.role = 'customer' AND s.created_ts IS NOT NULL GROUP BY 1"))
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r["day"]: (r["n_messages"], r["customers"]) for r in summary_jobs.distinct_customers_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for day, (n, c) in exact.items():
        assert got[day][0] == n
        if c < 100:
            assert got[day][1] == c
        else:
            assert abs(got[day][1] - c) <= 0.05 * c


def test_percentiles_within_rank_tolerance(spark, base):
    _, rows = duckdb_query(base, summary_sql.CHANNEL_FIRST_TOUCH_SQL)
    values = defaultdict(list)
    for channel, _, _, gos in rows:
        if gos is not None:
            values[channel].append(gos)
    got = {r["channel"]: r for r in summary_jobs.response_time_percentiles_approx(spark, base).collect()}
    assert set(got) == set(values)
    for channel, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[channel]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[channel][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
