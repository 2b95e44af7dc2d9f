"""SimHash near-duplicate groups, found through a covering family of bit masks.

Two fingerprints that differ in at most ``RADIUS`` bits are linked. A table of the
family keeps some bits and ignores the rest; the masks come from a small linear code,
so that for any ``RADIUS`` bits some table ignores all of them. Every linked pair
therefore meets in a bucket, with no chance involved.

Buckets that many distinct fingerprints share are split again by a second family over
the ignored bits. What is still together then differs in so few bits that its size is
bounded, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.components import connected_components
from replyscope.llm.words import LOWER_ASCII, UNSPACED, find_words, joined, text_slices
from replyscope.session import materialize
from replyscope.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Distinct fingerprints compared with each other in one bucket before it is split again.
BUCKET_LIMIT = 4096


def text_fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text's word shingles, repeats included; 0 for a text without words."""
    words = joined(find_words(texts, UNSPACED, LOWER_ASCII))
    data = words.data.tobytes()
    out = np.zeros(len(texts), np.uint64)
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    for i, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if low == high:
            continue
        span = min(shingle_words, high - low)
        starts, ends = words.starts[low : high - span + 1].tolist(), words.ends[low + span - 1 : high].tolist()
        hashes = np.fromiter((digest(data[s:e], seed) for s, e in zip(starts, ends)), np.uint64, len(starts))
        ones = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8))
            ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, simhash)`` for every row; the hash is the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = text_fingerprints(part.column("text"), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, simhash long")


def covering_masks(bits: list[int], radius: int = RADIUS) -> list[int]:
    """Masks over the given bit positions; any ``radius`` of them are all ignored by some mask.

    Position ``j`` gets a nonzero binary vector of ``radius + 1`` digits, and mask ``v`` keeps
    the positions whose vector has an odd product with ``v``. Any ``radius`` vectors have a
    common ``v`` with even products, because there is one more digit than vectors.
    """
    codes = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for j, bit in enumerate(bits) if ((j % codes + 1) & v).bit_count() % 2)
        for v in range(1, codes + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _mask_rows(masks: list[int]) -> F.Column:
    return F.array(*[F.struct(F.lit(i).alias("t"), F.lit(_signed(m)).alias("m")) for i, m in enumerate(masks)])


def _spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect exactly what links of at most ``radius`` bits connect."""
    left = np.arange(len(prints))
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= radius
            for other in left[near].tolist():
                yield root, other
                reached.append(other)
            left = left[~near]


def _bucket_links(buckets: DataFrame, radius: int) -> DataFrame:
    """Link the members of each bucket row; a bucket of n members gives n - 1 links at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            offsets = np.asarray(members.offsets)
            values = members.values
            prints = np.asarray(values.field("simhash")).view(np.uint64)
            keepers = np.asarray(values.field("keeper"))
            a, b = [], []
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                for x, y in _spanning_links(prints[low:high], radius):
                    a.append(keepers[low + x])
                    b.append(keepers[low + y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return buckets.select("members").mapInArrow(run, "a long, b long")


def near_duplicate_links(prints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` between keepers of distinct fingerprints, enough to connect every linked pair.

    ``prints`` has one row per distinct ``simhash`` with its ``keeper`` id.
    """
    masks = covering_masks(list(range(64)), radius)
    tables = prints.select("simhash", "keeper", F.explode(_mask_rows(masks)).alias("x")).select(
        F.struct("simhash", "keeper").alias("member"), F.col("x.t").alias("t"),
        F.col("simhash").bitwiseAND(F.col("x.m")).alias("key"),
    )
    sizes = tables.groupBy("t", "key").agg(
        F.count("*").alias("n"), F.min("member").alias("low"), F.max("member").alias("high")
    ).filter("n > 1")
    sizes = materialize(sizes)
    pairs = sizes.filter("n = 2").filter(
        F.bit_count(F.col("low.simhash").bitwiseXOR(F.col("high.simhash"))) <= radius
    ).select(F.col("low.keeper").alias("a"), F.col("high.keeper").alias("b"))

    crowded = tables.join(sizes.filter("n > 2").select("t", "key", "n"), ["t", "key"])
    small = crowded.filter(F.col("n") <= bucket_limit).groupBy("t", "key").agg(F.collect_list("member").alias("members"))

    free = [[bit for bit in range(64) if not mask >> bit & 1] for mask in masks]
    inner = F.array(*[_mask_rows([m | masks[i] for m in covering_masks(free[i], radius)]) for i in range(len(masks))])
    large = (
        crowded.filter(F.col("n") > bucket_limit)
        .select("t", "member", F.explode(F.get(inner, F.col("t"))).alias("x"))
        .groupBy("t", F.col("x.t").alias("u"), F.col("member.simhash").bitwiseAND(F.col("x.m")).alias("key"))
        .agg(F.collect_list("member").alias("members"))
    )
    return pairs.union(_bucket_links(small, radius)).union(_bucket_links(large, radius))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most ``radius`` bits.
    A null or empty text has fingerprint zero and is linked like any other. Rows without an id
    keep a null ``doc_id`` and link others like any row; a group that has no id at all has a
    null ``component_id``. Repeated rows are answered each. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    # Fingerprints are the nodes, so those that only rows without an id have link others too.
    distinct = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("low")))
    groups = connected_components(near_duplicate_links(distinct.withColumn("keeper", F.col("simhash")), radius))
    labels = distinct.join(groups, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "low", F.coalesce("component", "simhash").alias("component")
    )
    labels = materialize(labels)
    lowest = materialize(labels.groupBy("component").agg(F.min("low").alias("component_id")))
    labels = labels.join(lowest, "component").select("simhash", "component_id")
    return prints.join(labels, "simhash", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def documents_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every stored document."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
