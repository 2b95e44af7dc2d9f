"""Repeated windows against a plain count of word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from replyscope.llm import repeated_passages
from replyscope.llm.repeated_passages import remove_repeated_passages
from replyscope.llm.words import find_words, word_hashes


def brute(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for (doc, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((doc or -1, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def sample_rows(size):
    rng = random.Random(size)
    fresh = lambda n: [f"{rng.choice('aéz')}{rng.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(size + extra) for extra in (-1, 0, 1, 20)] + [["und"] * (size + 3), fresh(3) * size]
    rows = []
    for i in range(40):
        text = fresh(rng.randint(0, 60))
        for passage in rng.sample(passages, rng.randint(0, 3)):
            text += passage + fresh(rng.randint(0, 5))
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    return rows + [(90, None), (91, ""), (5, rows[5][1]), (None, rows[6][1]), (None, "x"), (92, "same " * 4000)]


@pytest.mark.parametrize("size,limit", [(35, 20_000), (12, 20_000), (35, 5), (4, 3)])
def test_removed_words_equal_brute_force(spark, documents, monkeypatch, size, limit):
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", 2000)
    rows = sample_rows(size)
    got = remove_repeated_passages(documents(rows), size, limit).collect()
    assert sorted((r.doc_id or -1, *r[1:]) for r in got) == brute(rows, size)


def test_empty_table(spark, documents):
    assert remove_repeated_passages(documents([])).count() == 0


def test_words_of_mirrored_patterns_differ():
    """Patterns whose polynomial hashes are equal for every odd base."""
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    mirror = pattern.translate(str.maketrans("ab", "ba"))
    hashes = word_hashes(find_words(pa.array([f"{pattern} {mirror} x {pattern}", "x", None])))
    assert hashes[0] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes.tolist())) == 3
