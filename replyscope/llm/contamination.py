"""Benchmark passages inside documents, by a prefix-filtered join of word shingles.

A document holds a window of a benchmark item only if it holds every shingle of the
window, so one shingle per window is prefix enough for the join. Shingles are ordered by
how often the documents hold them, and each window is looked up by its rarest one. The
place of that shingle then says where the window would have to begin and end (the
positional and length bounds), and the words there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.bitmaps import flagged, hash_bitmap
from replyscope.llm.words import LOWER_ASCII, Words, byte_class, find_words, joined, run_hashes, text_slices, word_hashes
from replyscope.session import materialize
from replyscope.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Words are made of digits, the letters a to z and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def _scan(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = joined(find_words(texts, ALPHANUMERIC, LOWER_ASCII))
    return words, word_hashes(words)


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every distinct window of the items: ``(passage, size, shingles, items)``.

    ``passage`` is the window's words joined by blanks, ``size`` their number, ``shingles`` the
    hashes of its shingles in order and ``items`` the ids of the items that hold it. An item of
    fewer words than a window is one window; one without words has none.
    """
    schema = pa.schema([
        ("item_id", pa.int64()), ("passage", pa.string()), ("size", pa.int32()), ("shingles", pa.list_(pa.int64())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, hashes = _scan(batch.column("text"))
            data, rows = words.data.tobytes(), []
            spans = zip(batch.column("item_id").to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist())
            for item, low, high in spans:
                size = min(window_words, high - low)
                width = min(shingle_words, size)
                if not size:
                    continue
                shingles = run_hashes(hashes, np.arange(low, high - width + 1), width).view(np.int64).tolist()
                for at in range(high - low - size + 1):
                    passage = data[words.starts[low + at] : words.ends[low + at + size - 1]].decode()
                    rows.append((item, passage, size, shingles[at : at + size - width + 1]))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

    found = items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        run, "item_id long, passage string, size int, shingles array<long>"
    )
    return found.groupBy("passage", "size", "shingles").agg(F.collect_set("item_id").alias("items"))


def _find_shingles(part: pa.RecordBatch, widths: list[int], bitmap: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of the texts that pass the bitmap: their hashes, first words and texts."""
    words, hashes = _scan(part.column("text"))
    text_of = np.repeat(np.arange(part.num_rows), words.count())
    shingles, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for width in widths:
        at = np.arange(max(0, len(hashes) - width + 1))
        at = at[text_of[at] == text_of[at + width - 1]]
        found = run_hashes(hashes, at, width)
        hit = flagged(bitmap, found)
        shingles.append(found[hit])
        places.append(at[hit])
    at = np.concatenate(places)
    return words, np.concatenate(shingles).view(np.int64), at, text_of[at]


def _shingle_counts(docs: DataFrame, shingles: DataFrame, widths: list[int]) -> DataFrame:
    """How often the documents hold each of the shingles: ``(shingle, n)``, stored; others may be listed too."""
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(shingles, "shingle"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                values, n = np.unique(_find_shingles(part, widths, bitmap.value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["shingle", "n"])

    counts = materialize(
        docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    bitmap.destroy()
    return counts


def _candidates(docs: DataFrame, prefixes: DataFrame, widths: list[int], window_words: int) -> DataFrame:
    """Each document with its number of words and the places of the shingles that windows are looked up by, stored.

    A place has the shingle, the number of its first word, the words around it that a window
    could reach, and how many of those stand before it.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(hash_bitmap(prefixes, "shingle"))
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, shingles, at, rows = _find_shingles(part, widths, bitmap.value)
                order = np.argsort(rows, kind="stable")
                shingles, at, rows = shingles[order], at[order], rows[order]
                low = np.maximum(at - window_words + 1, words.first[rows])
                high = np.minimum(at + window_words, words.first[rows + 1])
                data = words.data.tobytes()
                around = [data[s:e].decode() for s, e in zip(words.starts[low].tolist(), words.ends[high - 1].tolist())]
                columns = [
                    pa.array(shingles), pa.array((at - words.first[rows]).astype(np.int32)),
                    pa.array((at - low).astype(np.int32)), pa.array(around, pa.string()),
                ]
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                places = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=list(place)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.count()), places], ["doc_id", "n_words", "places"]
                )

    found = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<shingle: long, at: int, before: int, around: string>>"
    ))
    bitmap.destroy()
    return found


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document repeats windows of benchmark items.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``n_items`` (items with such windows), ``items_sha256`` (their ids, sorted as text
    and joined by commas) and ``contaminated``. Null and empty texts have no words. Repeated rows
    are answered each, whatever their ids. Items that share an id count as one; an item without
    an id marks words but is not counted. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(items, window_words))
    single = windows.select("passage", "size", F.posexplode("shingles").alias("offset", "shingle"))
    # Windows shorter than a shingle are looked up as a whole: at most SHINGLE_WORDS different widths.
    widths = [r[0] for r in windows.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect()]
    counts = _shingle_counts(docs, single, widths)
    # A shingle that no document holds rules its windows out.
    rarest = single.join(counts, "shingle", "left").groupBy("passage").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("x")
    ).filter("x.n > 0")
    prefixes = materialize(
        rarest.join(windows, "passage").select("passage", "size", "items", F.col("x.shingle"), F.col("x.offset"))
    )

    found = _candidates(docs, prefixes, widths, window_words)
    found = found.withColumn("row", F.monotonically_increasing_id())
    places = found.select("row", F.explode("places").alias("p")).select("row", "p.*")
    first = F.col("before") - F.col("offset")
    hits = (
        places.join(prefixes, "shingle")
        .filter(first >= 0)
        .filter(F.array_join(F.slice(F.split("around", " "), first + 1, F.col("size")), " ") == F.col("passage"))
        .select("row", (F.col("at") - F.col("offset")).alias("start"), "size", "items")
        .groupBy("row")
        .agg(
            F.collect_set(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("covered"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("items"),
        )
        .select("row", F.size(F.array_distinct(F.flatten("covered"))).cast("long").alias("n_hit"), "items")
    )
    none = F.array().cast("array<string>")
    return found.select("row", "doc_id", "n_words").join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every stored document."""
    return contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
