"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from replyscope.llm.components import connected_components
from replyscope.llm.near_duplicates import covering_masks, near_duplicate_groups, near_duplicate_links


def simhash(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: top(i) for i in prints}


def test_every_three_bits_are_ignored_by_some_mask():
    masks = covering_masks(list(range(64)))
    for bits in itertools.combinations(range(64), 3):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_groups_equal_brute_force(spark, documents):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(300)]
    texts = []
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.randint(1, 200))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(changed).title())
    texts += ["", None, "  \t ", "one", "One", "one two", "É é", "x" * 50_000, "same " * 5000, "same " * 5001]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    prints = {i: simhash(t) for i, t in rows}
    expected = brute_groups(prints)
    docs = documents(rows).withColumn("simhash", F.lit("clash")).withColumn("component_id", F.lit(1))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}


def test_crowded_buckets_are_split_without_losing_links(spark):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    near = {base}
    while len(near) < 250:
        value = rng.choice(sorted(near))
        for _ in range(rng.randint(1, 3)):
            value ^= 1 << rng.randrange(64)
        near.add(value)
    near |= {rng.getrandbits(64) for _ in range(50)}
    prints = dict(enumerate(near))
    rows = [(int(np.uint64(v).view(np.int64)), i) for i, v in prints.items()]
    frame = spark.createDataFrame(rows, "simhash long, keeper long")
    links = near_duplicate_links(frame, bucket_limit=8)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in prints} == brute_groups(prints)


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (9, "A b c d"), (None, "quite another text here")]
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicate_groups(documents(rows)).collect())
    assert got == [(-1, -1), (-1, 7), (7, 7), (7, 7), (9, 7)]
    assert near_duplicate_groups(documents([])).count() == 0


def test_rows_without_an_id_link_others(spark, documents):
    rng, vocabulary = random.Random(3), [f"word{i}" for i in range(300)]
    distance = lambda a, b: (simhash(a) ^ simhash(b)).bit_count()
    while True:
        words = rng.choices(vocabulary, k=150)
        chain = [" ".join(words)]
        for _ in range(2):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            chain.append(" ".join(words))
        first, middle, last = chain
        if 0 < distance(first, middle) <= 3 and 0 < distance(middle, last) <= 3 < distance(first, last):
            break
    rows = [(5, first), (None, middle), (8, last), (9, "far from the others")]
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(documents(rows)).collect())
    assert got == [(-1, 5), (5, 5), (8, 5), (9, 9)]
