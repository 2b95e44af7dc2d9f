"""Groups of documents that share most of their word shingles, found with a forest of sorted signatures.

A signature holds one byte for each of many random orders of all shingles: documents agree in
a byte about as often as their sets overlap. The signatures are sorted several times, each time
by other bytes first. Documents that share a long prefix in some order are candidates, and
how long it must be adapts to the region: a few bytes where signatures are sparse, more bytes
and more orders where thousands lie close together. A link counts only once the whole sets
of both documents confirm it.

Linking runs twice. First each document meets its neighbours in a few of the orders, which
joins large groups of copies with few comparisons. Then all orders are searched for links
between documents that are still in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.bitmaps import flagged, hash_bitmap
from replyscope.llm.components import connected_components
from replyscope.llm.words import mix
from replyscope.session import materialize, new_work_dir
from replyscope.sources.tables import read_table

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85  # linked sets share at least this part of all their shingles

STEP = 10  # bytes between the first bytes of two sorted orders
SIGNATURE = 160
# Bytes of the shared prefix, and the orders searched with it: so many that two sets at the limit of
# similarity share a prefix in one of them with a chance above 0.9999.
DEPTHS = ((5, 16), (8, 32), (12, 64), (18, 170))
PAIR_LIMIT = 16  # sets of a region whose likely pairs are listed; more are compared where they meet
# Comparisons of a region, in sets times shingles. Larger regions are searched with the next, longer prefix.
REGION_LIMIT = 2_000_000_000
REGION_SHINGLES = 8_000_000  # shingles that one task holds of a region
FIRST_ORDERS = 3  # orders whose neighbours are linked first
# Equal bytes that a candidate needs. Pairs at the limit of similarity have 136 on average, and fewer
# than this in 1 of 30,000 cases.
LEAST_EQUAL = 118

PART_BYTES = 1 << 20  # bytes of a long text cut into words together
PART_HASHES = 1 << 13  # shingles that enter the signature together

# ASCII letters to lower case, and everything that separates words to blanks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def text_shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a text with fewer words is one shingle."""
    data = (text or "").encode().translate(FOLD)
    digest, found, words, start = xxhash.xxh3_64_intdigest, [], [], 0
    while start < len(data):
        end = data.find(b" ", start + PART_BYTES)
        end = len(data) if end < 0 else end
        words = words[1 - SHINGLE_WORDS :] + data[start:end].split(b" ")
        words = [w for w in words if w]
        runs = zip(*(words[i:] for i in range(SHINGLE_WORDS)))
        found.append(np.unique(np.fromiter(map(digest, map(b" ".join, runs)), np.uint64)))
        start = end
    hashes = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
    if not len(hashes) and words:
        hashes = np.array([digest(b" ".join(words))], np.uint64)
    return hashes


def signature(hashes: np.ndarray) -> bytes:
    """One byte for each order of the shingles: a digest of the set's first shingle in that order."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), PART_HASHES):
        part = FACTORS[:, None] * hashes[None, start : start + PART_HASHES]
        np.minimum(low, part.min(axis=1), out=low)
    return mix(low).astype(np.uint8).tobytes()


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per row its ``doc_id``, the number of its shingles, two digests of the set, its signature and the set itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                sets = [text_shingles(t) for t in part.column("text").to_pylist()]
                mixed = [mix(s).sum(dtype=np.uint64) for s in sets]
                plain = [s.sum(dtype=np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                     pa.array(np.array(mixed, np.uint64).view(np.int64)), pa.array(np.array(plain, np.uint64).view(np.int64)),
                     pa.array([signature(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "one", "two", "signature", "shingles"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, one long, two long, signature binary, shingles binary"
    )


def leading_bytes(level: int) -> np.ndarray:
    """For every order searched at one level, the signature bytes that its prefix holds."""
    depth, orders = DEPTHS[level]
    if level == 0:
        return (np.arange(orders)[:, None] * STEP + np.arange(depth)) % SIGNATURE
    rng = np.random.default_rng(level)
    return np.stack([rng.choice(SIGNATURE, depth, replace=False) for _ in range(orders)])


def prefix_regions(classes: DataFrame, level: int) -> DataFrame:
    """``(node, turn, region)``: for every set and order the region of all sets with the same prefix."""
    places = leading_bytes(level)
    factors = mix(np.arange(1, places.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = _stride(part.column("signature"), SIGNATURE)
                turns = np.tile(np.arange(len(places)), len(rows))
                prefixes = (mix(rows[:, places].astype(np.uint64) + np.uint64(1)) * factors).sum(axis=2, dtype=np.uint64)
                regions = mix(prefixes.reshape(-1) + turns.astype(np.uint64))
                nodes = np.repeat(part.column("node").to_numpy(), len(places))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(turns, pa.int32()), pa.array(regions.view(np.int64))], ["node", "turn", "region"]
                )

    return classes.select("node", "signature").mapInArrow(run, "node long, turn int, region long")


SET_KEY = ["one", "two", "n_shingles"]


def _overlapping(sizes_a, sizes_b):
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * np.minimum(sizes_a, sizes_b) >= SIMILAR_PERCENT * np.maximum(sizes_a, sizes_b)


def _stride(column: pa.Array, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _neighbour_pairs(regions: DataFrame) -> DataFrame:
    """Pairs of sets that lie next to each other in a sorted order and look similar."""
    rows = regions.filter(F.col("turn") < FIRST_ORDERS).select("turn", "region", "rotated", "node", "n_shingles")
    # Equal signatures may be many, so the node takes part in the dealing.
    rows = rows.repartitionByRange("turn", "rotated", "node").sortWithinPartitions("turn", "rotated", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            if not table.num_rows:
                continue
            last = table.slice(table.num_rows - 1).to_batches()[0]
            region, node, size = (table.column(c).to_numpy() for c in ("region", "node", "n_shingles"))
            bytes_ = _stride(table.column("rotated"), SIGNATURE)
            near = (region[1:] == region[:-1]) & _overlapping(size[1:], size[:-1])
            near &= (bytes_[1:] == bytes_[:-1]).sum(axis=1) >= LEAST_EQUAL
            yield pa.RecordBatch.from_arrays([pa.array(node[:-1][near]), pa.array(node[1:][near])], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _region_pairs(regions: DataFrame) -> DataFrame:
    """Pairs that look similar within each row's ``members`` and are not of one group yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.asarray(batch.column("members").offsets).tolist()
            values = batch.column("members").values
            node, size, group = (np.asarray(values.field(c)) for c in ("node", "n_shingles", "group"))
            rows = _stride(values.field("signature"), SIGNATURE)
            a, b = [], []
            for low, high in zip(offsets[:-1], offsets[1:]):
                for i in range(low, high - 1):
                    others = i + 1 + np.flatnonzero(group[i + 1 : high] != group[i])
                    others = others[_overlapping(size[others], size[i])]
                    others = others[(rows[others] == rows[i]).sum(axis=1) >= LEAST_EQUAL]
                    a += [node[i]] * len(others)
                    b += node[others].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return regions.select("members").mapInArrow(run, "a long, b long")


def _whole_sets(nodes: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the given nodes, stored."""
    spark = sets.sparkSession
    keys = materialize(classes.join(nodes.distinct(), "node", "left_semi").select("node", *SET_KEY))
    # Tells which digests may be asked for, so that most other sets are left out before they are shuffled.
    bitmap = spark.sparkContext.broadcast(hash_bitmap(keys, "one"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(flagged(bitmap.value, batch.column("one").to_numpy().view(np.uint64))))

    asked = sets.select(*SET_KEY, "shingles").mapInArrow(run, "one long, two long, n_shingles long, shingles binary")
    folder = new_work_dir(spark, "shingle-sets")
    asked.join(keys, SET_KEY).groupBy("node").agg(F.first("shingles").alias("shingles")).write.parquet(folder)
    bitmap.destroy()
    return spark.read.parquet(folder)


def _confirmed(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    both = (
        pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def spanning_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Index pairs that connect exactly what all links between the sets connect."""
    sizes = np.array([len(s) for s in sets])
    shingles = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(shingles, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(shingles.max()) + 1, bool)
    left = np.arange(len(sets))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            marked[own[i]] = True
            starts = np.cumsum(np.concatenate([[0], sizes[left[:-1]]]))
            shared = np.add.reduceat(marked[np.concatenate([own[j] for j in left])], starts, dtype=np.int64)
            marked[own[i]] = False
            linked = 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes[left] - shared)
            for j in left[linked].tolist():
                yield i, j
                reached.append(j)
            left = left[~linked]


def _crowd_links(rows: DataFrame, full: DataFrame) -> DataFrame:
    """Links that connect the similar sets of each region; a region of n sets gives n - 1 at most."""
    met = rows.select("region", "node").join(full, "node").select("region", "node", "shingles")

    def links(nodes: list[int], sets: list[bytes]) -> pa.RecordBatch:
        found = [(nodes[i], nodes[j]) for i, j in spanning_links([np.frombuffer(s, np.uint64) for s in sets])]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, nodes, sets = None, [], []
        for batch in batches:
            for own, node, shingles in zip(*(column.to_pylist() for column in batch.columns)):
                if own != region and nodes:
                    yield links(nodes, sets)
                    nodes, sets = [], []
                region = own
                nodes.append(node)
                sets.append(shingles)
        if nodes:
            yield links(nodes, sets)

    return met.repartition("region").sortWithinPartitions("region").mapInArrow(run, "a long, b long")


def _paired_blocks(rows: DataFrame, grouped: DataFrame) -> DataFrame:
    """Regions too large for one task, as smaller ones ``(region, node)`` in which any two of their sets still meet.

    The sets are dealt into blocks, and every two blocks make a region. Those with sets of one group only are left out.
    """
    twice = F.greatest(F.sqrt(F.col("n") * F.col("total") / REGION_LIMIT), F.col("total") / REGION_SHINGLES) * 2
    blocks = F.greatest(F.ceil(twice), F.lit(2)).cast("int")
    own = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("block != other")
    region = F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other"))
    met = materialize(met.select(region.alias("region"), "node").join(grouped.select("node", "group"), "node"))
    mixed = materialize(met.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high"))
    return met.join(mixed, "region", "left_semi").select("region", "node")


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _remaining_links(regions: DataFrame, classes: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links of all orders between sets of different groups, each region searched at its own depth."""
    grouped = materialize(
        classes.join(groups.select("node", F.col("component").alias("group")), "node", "left")
        .select("node", "n_shingles", "signature", F.coalesce("group", "node").alias("group"))
    )
    pairs, crowds = [], []
    for level in range(len(DEPTHS)):
        if level:
            regions = materialize(prefix_regions(crowded.join(grouped, "node"), level))
        mixed = (
            regions.select("region", "node").join(grouped.select("node", "group", "n_shingles"), "node")
            .groupBy("region")
            .agg(
                F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"),
                F.sum("n_shingles").cast("double").alias("total"),
            )
            .filter("low != high")
            .withColumn("fits", (F.col("n") * F.col("total") <= REGION_LIMIT) & (F.col("total") <= REGION_SHINGLES))
            .select("region", "n", "total", "fits")
        )
        rows = materialize(regions.select("region", "node").join(materialize(mixed), "region"))
        small = rows.filter(F.col("n") <= PAIR_LIMIT).join(grouped, "node").groupBy("region").agg(
            F.collect_list(F.struct("node", "n_shingles", "group", "signature")).alias("members")
        )
        pairs.append(_region_pairs(small))
        rows = rows.filter(F.col("n") > PAIR_LIMIT)
        crowds.append(rows.filter("fits").select("region", "node"))
        rows = rows.filter("not fits")
        crowded = materialize(rows.select("node").distinct())
        if crowded.isEmpty():
            break
    else:
        crowds.append(_paired_blocks(rows, grouped))
    pairs, crowds = _distinct_pairs(reduce(DataFrame.union, pairs)), reduce(DataFrame.union, crowds)
    full = _whole_sets(_ends(pairs).union(crowds.select("node")), classes, sets)
    return materialize(_confirmed(pairs, full).union(_crowd_links(crowds, full)))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by similar sets of word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to. Texts without words (null ones too) have no shingles and are
    linked with nothing. Rows without an id link others like any row and keep a null ``doc_id``;
    a group without any id has a null ``component_id``. Repeated rows are answered each. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shingles")
    shingle_sets(docs).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Documents with equal sets are one node.
    classes = sets.filter("n_shingles > 0").groupBy(*SET_KEY).agg(F.min("doc_id").alias("low"), F.first("signature").alias("signature"))
    classes.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # Sets of fewer than 6 shingles are similar enough to none but equal ones.
    least = next(n for n in range(1, 101) if 100 * n >= SIMILAR_PERCENT * (n + 1))
    entries = materialize(prefix_regions(classes.filter(F.col("n_shingles") >= least), 0))
    shared = materialize(entries.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1").select("region"))
    regions = materialize(entries.join(shared, "region"))
    turned = F.concat(F.substring("signature", F.col("turn") * STEP + 1, F.lit(SIGNATURE)), F.substring("signature", F.lit(1), F.col("turn") * STEP))
    sortable = materialize(
        regions.filter(F.col("turn") < FIRST_ORDERS).join(classes.select("node", "n_shingles", "signature"), "node")
        .withColumn("rotated", turned)
    )
    pairs = _distinct_pairs(_neighbour_pairs(sortable))
    groups = materialize(connected_components(_confirmed(pairs, _whole_sets(_ends(pairs), classes, sets))))
    rest = _remaining_links(regions, classes, sets, groups)
    if not rest.isEmpty():
        stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(stars.union(rest))

    labelled = materialize(
        classes.join(groups, "node", "left").select(*SET_KEY, "low", F.coalesce("component", "node").alias("component"))
    )
    lowest = materialize(labelled.groupBy("component").agg(F.min("low").alias("component_id")))
    labelled = materialize(labelled.join(lowest, "component").select(*SET_KEY, "component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sets.select("doc_id", *SET_KEY).join(labelled, SET_KEY, "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_similar_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of every stored document, and whether it is the one to keep."""
    groups = similar_groups(read_table(spark, base, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
