"""Exact top-k search by inner product over all vectors, with the MaxScore rule.

Each dimension of a query is a term, and the vectors' values in that dimension are its
postings. From the largest and smallest posting follows the most that a term can add to a
score. Once ``k`` good answers are known, terms that together cannot lift a vector to the
worst of them are non-essential: only the postings of the others are traversed, and the
non-essential ones are probed for the vectors that are still competitive.

Vectors are dealt to shards and queries to blocks of bounded size. Every block meets every
shard in a task of its own, and the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyscope.sources.tables import read_table

TOP = 5
QUERY_EVERY = 50
SCALE = 256
SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
# Vectors scored at once; the bar that later ones must reach rises in between.
STEP_VECTORS = 2048
# Non-essential terms probed before competitive vectors are sorted out again.
PROBE_TERMS = 8


def _matrix(rows: pa.ChunkedArray) -> np.ndarray:
    """The integer vectors as exact floats; a short vector counts as zero in the dimensions it lacks."""
    rows = rows.combine_chunks()
    sizes = np.diff(np.asarray(rows.offsets))
    out = np.zeros((len(rows), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(rows.flatten(), dtype=np.float64)
    return out


class Shard:
    """Postings of some vectors, which answers queries with their best ``k``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.asfortranarray(vectors[order])
        self.most = np.maximum(vectors.max(axis=0), 0)
        self.least = np.minimum(vectors.min(axis=0), 0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to the smaller id."""
        n = min(len(query), self.postings.shape[1])
        query = query[:n]
        bounds = np.maximum(query * self.most[:n], query * self.least[:n])
        terms = np.argsort(-bounds, kind="stable")
        weights = query[terms]
        # What the terms from each place on can add together.
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0.0)
        ids, scores, bar = np.empty(0, np.int64), np.empty(0), -np.inf
        for start in range(0, len(self.ids), STEP_VECTORS):
            postings = self.postings[start : start + STEP_VECTORS]
            essential = int(np.argmax(rest < bar)) if bar > 0 else n
            sums = postings[:, terms[:essential]] @ weights[:essential]
            alive = np.flatnonzero(sums + rest[essential] >= bar)
            sums = sums[alive]
            for at in range(essential, n, PROBE_TERMS):
                probed = terms[at : at + PROBE_TERMS]
                sums = sums + postings[np.ix_(alive, probed)] @ query[probed]
                keep = sums + rest[min(n, at + PROBE_TERMS)] >= bar
                alive, sums = alive[keep], sums[keep]
            found = self.ids[start + alive]
            other = found != query_id
            ids, scores = np.append(ids, found[other]), np.append(scores, sums[other])
            # Ids rise within and across steps, so a stable sort leaves ties to the smaller id.
            top = np.argsort(-scores, kind="stable")[:k]
            top.sort()
            ids, scores = ids[top], scores[top]
            if len(scores) == k:
                bar = scores.min()
        return ids, scores


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(256 x)``; unusable vectors are left out.

    A vector is unusable if it or its id is null, or if a component is null or not finite.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"),
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers whose products sum to less than
    2**53). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer rows if there
    are fewer vectors. Ties go to the smaller id. Vectors that carry the query's id are its own.
    Repeated vectors are all candidates; a repeated query is answered once.
    """
    queries = queries.dropDuplicates(["vec_id"])
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = vectors.select("*", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    asked = queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def answer(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        if not asked.num_rows or not dealt.num_rows:
            return schema.empty_table()
        shard = Shard(np.asarray(dealt.column("vec_id")), _matrix(dealt.column("vector")))
        asked_ids, found = asked.column("vec_id").to_pylist(), []
        for query_id, query in zip(asked_ids, _matrix(asked.column("vector"))):
            found.append(shard.best(query_id, query, k))
        columns = [
            np.repeat(asked_ids, [len(ids) for ids, _ in found]),
            np.concatenate([ids for ids, _ in found]), np.concatenate([s for _, s in found]).astype(np.int64),
        ]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    answers = (
        asked.select("*", every(shards).alias("shard")).groupBy("block", "shard")
        .cogroup(dealt.select("*", every(blocks).alias("block")).groupBy("block", "shard"))
        .applyInArrow(answer, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest stored embeddings of every embedding whose id is divisible by 50."""
    vectors = integer_vectors(read_table(spark, base, "embeddings"))
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
