"""Top-k answers against a full sort of all scores."""

from __future__ import annotations

import math
import random

import pytest

from replyscope.llm import vector_search
from replyscope.llm.vector_search import integer_vectors, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, query_ids, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    out = []
    for q, vector in dict(r for r in whole if r[0] in query_ids).items():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in whole if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", ["dense", "sparse", "tied"])
def test_answers_equal_a_full_sort(spark, monkeypatch, shape):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(vector_search, "STEP_VECTORS", 40)
    rng = random.Random(6)
    draw = {
        "dense": lambda: rng.gauss(0, 1), "sparse": lambda: rng.random() * (rng.random() < 0.1),
        "tied": lambda: rng.choice([0.0, 0.5]),
    }[shape]
    rows = [(i, [draw() for _ in range(12 if i % 9 else 7)]) for i in range(500)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]
    rows = [(i, [float(round(x * 1024) / 1024) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    vectors = integer_vectors(table)
    got = nearest_vectors(vectors, vectors.filter("vec_id % 25 = 0"), 5).collect()
    assert sorted(tuple(r) for r in got) == brute(rows, {i for i, _ in rows if i % 25 == 0}, 5)


def test_unusable_vectors_few_vectors_and_empty_tables(spark):
    odd = [(0, [1.0, 2.0], 1), (1, None, 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [float("inf"), 1.0], 1),
           (None, [1.0, 1.0], 1), (5, [-0.001, 0.0], 1), (6, [], 1)]
    vectors = integer_vectors(spark.createDataFrame(odd, SCHEMA))
    assert sorted(tuple(r) for r in nearest_vectors(vectors, vectors.filter("vec_id = 0")).collect()) == [
        (0, 1, 6, 0), (0, 2, 5, -256),
    ]
    none = integer_vectors(spark.createDataFrame([], SCHEMA))
    assert nearest_vectors(none, none).count() == 0
    assert nearest_vectors(vectors, none).count() == 0
