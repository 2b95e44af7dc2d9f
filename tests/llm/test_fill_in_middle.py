"""Fill-in-the-middle texts against a plain version that lists all units of a text."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from replyscope.llm.fill_in_middle import UnitSkipList, fill_in_middle, restored_text


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_skip_list_finds_every_unit():
    rng = random.Random(3)
    for text in ["", "a", "é", "ab" * 700, "a b" * 400, "".join(rng.choices("abZ é中😀\n", k=3000)), "x" * 64 + " " + "y" * 64]:
        units = UnitSkipList(text)
        spans = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        assert units.n_units == len(spans)
        assert [units.position(i) for i in range(len(spans) + 1)] == spans + [len(text)]


def test_letters_go_on_over_the_border_of_two_parts(monkeypatch):
    monkeypatch.setattr("replyscope.llm.fill_in_middle.PART_CHARS", 64)
    units = UnitSkipList("a" * 100 + "." + "b" * 100)
    assert (units.n_units, units.position(1), units.position(2)) == (3, 100, 101)


def test_outputs_equal_plain_version_and_restore(spark, documents):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcXYZ  .,é中😀\n", k=rng.randint(1, 400))) for _ in range(200)]
    texts += ["", None, " ", "one", "has <P> inside", "<M>", "a<S", "<", "é" * 999, "word " * 60_000, "\x00 nul", "same", "same"]
    rows = list(enumerate(texts)) + [(None, "no id"), (7, "repeated id"), (7, "repeated id")]
    docs = documents(rows).withColumn("output", F.lit("clash")).withColumn("form", F.lit(1))
    got = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    found = sorted(((r.doc_id, *r[1:6], r.restored) for r in got), key=repr)
    assert found == sorted(((i, *plain_version(i, t), t or "") for i, t in rows), key=repr)


def test_empty_table(spark, documents):
    assert fill_in_middle(documents([])).collect() == []
