"""Benchmark windows in documents against a plain comparison of word sequences."""

from __future__ import annotations

import hashlib
import random
import re

from replyscope.llm.contamination import contamination


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute(text, items):
    have = words(text)
    hit, held = set(), set()
    for item, passage in items:
        item_words = words(passage)
        size = min(10, len(item_words))
        for i in range(len(item_words) - size + 1) if size else ():
            for j in range(len(have) - size + 1):
                if have[j : j + size] == item_words[i : i + size]:
                    hit.update(range(j, j + size))
                    held.add(str(item))
    digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
    return len(have), len(hit), len(held), digest, bool(hit)


def test_hits_equal_brute_force(spark, documents):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Á", "x1", *(f"w{i}" for i in range(40))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 9, 10, 11, 30])))) for i in range(5, 25)]
    items += [(5, items[3][1]), (101, ""), (102, None), (103, "the " * 30), (104, items[7][1]), (104, items[7][1])]
    rows = []
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 80))
        passage = words(rng.choice(items)[1])
        cut = rng.randint(0, 3)
        at = rng.randint(0, len(text))
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(text[:at] + passage[cut:] + text[at:]).upper()))
    rows += [(60, None), (61, ""), (62, "!!"), (63, "the " * 3000), (1, rows[1][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in contamination(documents(rows), table).collect())
    assert got == sorted((i, *brute(text, items)) for i, text in rows)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(documents([(1, "a b")]), none).collect()] == [0]
    assert contamination(documents([]), none).count() == 0
