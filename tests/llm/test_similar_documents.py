"""Groups of similar documents against a comparison of all shingle sets."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from replyscope.llm import similar_documents
from replyscope.llm.similar_documents import similar_groups, text_shingles


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def near_copies(rng, groups, most):
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(groups):
        words = rng.choices(vocabulary, k=rng.randint(1, 150))
        for _ in range(rng.randint(1, most)):
            changed = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\t".join(changed))
    return texts


def test_groups_equal_brute_force(spark, documents):
    texts = near_copies(random.Random(6), 60, 8)
    texts += ["", None, " \n ", "one", "One", "one two", "one  two", "É é x", "é é x", "same " * 9000, "same same same", "a b c d e f g h", "a b c d e f g h i"]
    rows = [(5000 - i, t) for i, t in enumerate(texts)]
    docs = documents(rows).withColumn("n_shingles", F.lit("clash")).withColumn("node", F.lit(1))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == brute(rows)


def test_crowded_regions_are_searched_deeper(spark, documents, monkeypatch):
    monkeypatch.setattr(similar_documents, "REGION_LIMIT", 20 * 20 * 110)
    monkeypatch.setattr(similar_documents, "FIRST_ORDERS", 1)
    rows = list(enumerate(near_copies(random.Random(9), 3, 120)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(rows)).collect()}
    expected = brute(rows)
    assert sum(got[i] == expected[i] for i in expected) >= 0.98 * len(expected)


def test_crowds_are_compared_whole(spark, documents, monkeypatch):
    monkeypatch.setattr(similar_documents, "PAIR_LIMIT", 2)
    rows = list(enumerate(near_copies(random.Random(11), 6, 60)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(rows)).collect()}
    assert got == brute(rows)


def test_crowds_larger_than_a_task_lose_no_link(spark, documents, monkeypatch):
    monkeypatch.setattr(similar_documents, "REGION_LIMIT", 15 * 15 * 110)
    monkeypatch.setattr(similar_documents, "DEPTHS", similar_documents.DEPTHS[:1])
    monkeypatch.setattr(similar_documents, "FIRST_ORDERS", 0)
    rows = list(enumerate(near_copies(random.Random(9), 3, 120)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(documents(rows)).collect()}
    assert got == brute(rows)


def test_rows_without_id_and_repeated_rows(spark, documents):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (8, text + " more"), (8, text + " more"), (3, "more " + text), (None, "alone"), (None, None)]
    got = sorted(((r.doc_id, r.component_id) for r in similar_groups(documents(rows)).collect()), key=repr)
    assert got == sorted([(None, 3), (8, 3), (8, 3), (3, 3), (None, None), (None, None)], key=repr)


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "Ab cd  ef\ngh " * 30 + "End"
    whole = text_shingles(text)
    assert len(whole) == len(shingles(text))
    monkeypatch.setattr(similar_documents, "PART_BYTES", 5)
    assert np.array_equal(text_shingles(text), whole)


def test_empty_table(spark, documents):
    assert similar_groups(documents([])).collect() == []
