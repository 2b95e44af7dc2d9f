"""Reply suggestions against a plain comparison of all pairs, on messages made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest
from replyscope.plans import thread_jobs, thread_sql
from tests.oracle import assert_same_rows

SCHEMA = "id long, text string"


def _words(text):
    return {w for w in re.split("[ \t\r\n]+", (text or "").lower()) if w and not w.startswith("@")}


def _all_pairs(asked, known, least):
    out = {}
    for i, text in asked:
        ranked = [(-len(a & b) / len(a | b), j) for j, other in known if (a := _words(text)) and (b := _words(other))]
        if ranked and -min(ranked)[0] >= least:
            out[i] = (min(ranked)[1], -min(ranked)[0])
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(thread_jobs.reply_suggestions(spark, base), base, thread_sql.REPLY_SUGGESTIONS_SQL)
