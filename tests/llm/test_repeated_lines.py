"""Repeated lines against a plain count in Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from replyscope.llm.repeated_lines import LineRuns, drop_repeated_lines
from replyscope.session import new_work_dir


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute(rows, min_chars=40, min_documents=5):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        doc = -1 if doc is None else doc
        lines = (text or "").split("\n")
        gone = [
            len(key(x)) >= min_chars and len(holders[key(x)]) >= min_documents and doc != max(holders[key(x)]) for x in lines
        ]
        out.append((doc, "\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone)))
    return sorted(out)


def sample_rows():
    rng = random.Random(4)
    common = [f"line {i} " + "é" * 30 + " End" for i in range(8)] + ["x" * 39, "y" * 40, "short", ""]
    rows = []
    for i in range(60):
        lines = [rng.choice([" %s\r", "%s", "\t%s "]) % rng.choice([str.upper, str])(rng.choice(common)) for _ in range(rng.randint(0, 9))]
        rows.append((i, "\n".join(lines + [f"own line {i} that nobody else has, of a good length"])))
    rows += [(100, None), (101, ""), (102, "\n\n"), (7, rows[7][1]), (None, rows[8][1]), (None, common[0])]
    return rows + [(200, "\n".join(common * 300))]


def test_kept_lines_equal_brute_force(spark, documents):
    rows = sample_rows()
    for batches in (1, 4):
        docs = documents(rows).withColumn("line", F.lit("clash")).withColumn("dropped", F.lit(3))
        got = drop_repeated_lines(docs, batches=batches)
        assert got.columns == [*docs.columns, "lines_before", "lines_dropped"]
        found = [(-1 if r.doc_id is None else r.doc_id, r.text, r.lines_before, r.lines_dropped) for r in got.collect()]
        assert sorted(found) == brute(rows)


def test_runs_are_merged_by_level_and_admit_a_hash_once(spark):
    runs = LineRuns(spark, new_work_dir(spark, "test-runs"), fanout=2)
    seen = set()
    for i in range(7):
        batch = {(h, h + 1) for h in range(i * 5, i * 5 + 8)}
        fresh = runs.admit(spark.createDataFrame(sorted(batch), "h1 long, h2 long"))
        assert {tuple(r) for r in fresh.collect()} == batch - seen
        seen |= batch
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert sorted(tuple(r) for r in runs.hashes().collect()) == sorted(seen)


def test_empty_table(spark, documents):
    assert drop_repeated_lines(documents([])).count() == 0
