"""Removes passages that repeat anywhere in a corpus, found through super-k-mers.

A window is a run of consecutive words of one document. Its minimiser is the smallest hash
of the shorter word runs inside it, so equal windows have equal minimisers, and neighbouring
windows mostly share one. Such neighbours travel together, as one string of all their words,
to the task that holds their minimiser; there the windows are cut apart, sorted and counted.

Two bitmaps of fixed size steer the strings. Those whose minimiser occurs only once stay at
home: their windows cannot repeat. Those of a minimiser that very many documents share would
fill one task, so their windows travel as hashes, which Spark counts before and after the
shuffle however many are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.bitmaps import flagged, hash_bitmap
from replyscope.llm.words import (
    WORD_BASES, Words, find_words, joined, mix, run_hashes, text_slices, window_starts, word_hashes,
)
from replyscope.session import materialize
from replyscope.sources.tables import read_table

WINDOW_WORDS = 35
MINIMISER_WORDS = 10
# Strings of one minimiser that a single task takes; beyond it their windows travel as hashes.
MINIMISER_LIMIT = 20_000
# Bytes of strings whose windows are sorted at once, if their minimisers allow a cut.
SORT_BYTES = 3 << 20


def window_hashes(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, and two independent 64-bit hashes of each."""
    at, hashes = window_starts(words.first, window_words), word_hashes(words)
    return at, run_hashes(hashes, at, window_words), run_hashes(mix(hashes), at, window_words, WORD_BASES[1])


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position (fewer at the end)."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        out = values.copy()
        np.minimum(values[:-step], values[step:], out=out[:-step])
        values, reach = out, reach + step
    return values


def super_kmers(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one minimiser.

    Gives the minimisers, the first words of each run's first and last window, and how often
    the minimiser occurs in the run.
    """
    at = window_starts(words.first, window_words)
    if not len(at):
        return np.empty(0, np.uint64), at, at, at
    width = min(MINIMISER_WORDS, window_words)
    hashes = word_hashes(words)
    short = run_hashes(hashes, np.arange(len(hashes) - width + 1), width)
    lowest = _smallest_within(short, window_words - width + 1)[at]
    new = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (at[1:] != at[:-1] + 1)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    minimisers, first, last = lowest[first], at[first], at[last]
    sizes = last - first + window_words - width + 1
    ends = np.cumsum(sizes)
    inside = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
    times = np.add.reduceat(short[inside] == np.repeat(minimisers, sizes), ends - sizes, dtype=np.int64)
    return minimisers, first, last, times


def _places(part: pa.RecordBatch, words: Words, at: np.ndarray) -> list[pa.Array]:
    """The document, text hash and word number of each of the words ``at``."""
    rows = np.searchsorted(words.first, at, side="right") - 1
    take = pa.array(rows)
    return [part.column("doc_id").take(take), part.column("text_hash").take(take), pa.array(at - words.first[rows])]


PLACE = "doc_id long, text_hash long, at long"


def _shared_minimisers(docs: DataFrame, window_words: int) -> DataFrame:
    """Minimisers that occur more than once, ``(minimiser, n)``; equal windows hold theirs at different places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=1 << 20):
                found, _, _, times = super_kmers(joined(find_words(part.column("text"))), window_words)
                values, where = np.unique(found, return_inverse=True)
                n = np.bincount(where, times, len(values)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["minimiser", "n"])

    counts = docs.select("text").mapInArrow(run, "minimiser long, n long")
    return materialize(counts.groupBy("minimiser").agg(F.sum("n").alias("n")).filter("n > 1"))


def _repeats_in_strings(strings: DataFrame, window_words: int) -> DataFrame:
    """Word spans covered by repeated windows, from strings laid out and sorted by minimiser."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks().to_batches()[0]
        words = joined(find_words(rows.column("words")))
        at, first, second = window_hashes(words, window_words)
        order = np.lexsort((second, first))
        same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        hit = at[repeated]
        new = np.concatenate([[True], hit[1:] != hit[:-1] + 1]) if len(hit) else np.empty(0, bool)
        start = hit[new]
        end = np.append(hit[np.flatnonzero(new)[1:] - 1], hit[-1:]) + window_words
        row = np.searchsorted(words.first, start, side="right") - 1
        take, offset = pa.array(row), np.asarray(rows.column("at"))[row] - words.first[row]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(take), rows.column("text_hash").take(take), pa.array(start + offset), pa.array(end + offset)],
            ["doc_id", "text_hash", "start", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in text_slices(batch, "words"):
                keys = np.asarray(part.column("minimiser"))
                # Rows before the last minimiser of this part are complete.
                cut = int(np.searchsorted(keys == keys[-1], True))
                if keys[0] != keys[-1] or (held and held[-1].column("minimiser")[-1].as_py() != keys[0]):
                    held.append(part.slice(0, cut))
                    if sum(h.nbytes for h in held) >= SORT_BYTES:
                        yield spans(pa.Table.from_batches(held))
                        held = []
                    part = part.slice(cut)
                held.append(part)
        if held:
            yield spans(pa.Table.from_batches(held))

    laid_out = strings.repartition("minimiser").sortWithinPartitions("minimiser")
    return laid_out.mapInArrow(run, "doc_id long, text_hash long, start long, end long")


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS, minimiser_limit: int = MINIMISER_LIMIT) -> DataFrame:
    """Word spans ``(doc_id, text_hash, start, end)`` covered by windows that occur more than once.

    ``docs`` has ``doc_id``, ``text`` and ``text_hash``. Spans of a document may overlap.
    """
    context = docs.sparkSession.sparkContext
    minimisers = _shared_minimisers(docs, window_words)
    shared = context.broadcast(hash_bitmap(minimisers, "minimiser"))
    crowded = context.broadcast(hash_bitmap(minimisers.filter(F.col("n") > minimiser_limit), "minimiser"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = joined(find_words(part.column("text")))
                found, first, last, _ = super_kmers(words, window_words)
                go = flagged(shared.value, found) & ~flagged(crowded.value, found)
                found, first, last = found[go], first[go], last[go]
                data = words.data.tobytes()
                spans = zip(words.starts[first].tolist(), words.ends[last + window_words - 1].tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.view(np.int64)), *_places(part, words, first),
                        pa.array([data[s:e].decode() for s, e in spans], pa.string()),
                    ],
                    ["minimiser", "doc_id", "text_hash", "at", "words"],
                )

    def crowded_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = joined(find_words(part.column("text")))
                found, first, last, _ = super_kmers(words, window_words)
                inside = np.zeros(len(words.starts) + 1, np.int64)
                go = flagged(crowded.value, found)
                inside[first[go]] += 1
                inside[last[go] + 1] -= 1
                at, one, two = window_hashes(words, window_words)
                keep = np.cumsum(inside)[at] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[keep].view(np.int64)), pa.array(two[keep].view(np.int64)), *_places(part, words, at[keep])],
                    ["one", "two", "doc_id", "text_hash", "at"],
                )

    source = docs.select("doc_id", "text", "text_hash")
    spans = _repeats_in_strings(source.mapInArrow(pack, f"minimiser long, {PLACE}, words string"), window_words)
    if not crowded.value.any():
        return spans
    windows = materialize(source.mapInArrow(crowded_windows, f"one long, two long, {PLACE}"))
    # Stored, so that adaptive execution can split the places of a very common window.
    repeated = materialize(windows.groupBy("one", "two").count().filter("count > 1").drop("count"))
    return spans.union(
        windows.join(repeated, ["one", "two"]).select("doc_id", "text_hash", "at", F.col("at") + window_words)
    )


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_hash == b.text_hash)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, minimiser_limit: int = MINIMISER_LIMIT
) -> DataFrame:
    """Drop every word covered by a window of words that also starts anywhere else in the corpus.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other
    words joined by one blank. Windows are judged on the input. Null and empty texts have no
    words. A repeated row repeats its windows, whatever its id, so both rows lose them. Other
    columns are ignored.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash")
    )
    spans = repeated_spans(docs, window_words, minimiser_limit)
    spans = spans.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = joined(find_words(part.column("text")))
                data, counts = words.data.tobytes(), words.count()
                removed, kept = np.zeros(part.num_rows, np.int64), []
                for i, spans in enumerate(part.column("spans").to_pylist()):
                    low, high = int(words.first[i]), int(words.first[i + 1])
                    if not spans:
                        kept.append(data[words.starts[low] : words.ends[high - 1]].decode() if low < high else "")
                        continue
                    cover = np.zeros(high - low + 1, np.int64)
                    for span in spans:
                        cover[span["start"]] += 1
                        cover[span["end"]] -= 1
                    keep = np.flatnonzero(np.cumsum(cover[:-1]) == 0) + low
                    removed[i] = high - low - len(keep)
                    pieces = zip(words.starts[keep].tolist(), words.ends[keep].tolist())
                    kept.append(b" ".join([data[s:e] for s, e in pieces]).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return docs.join(spans, _same_document(docs, spans), "left").select(docs.doc_id, "text", "spans").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string"
    )


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every stored document without repeated passages, as word counts and a digest of what stays."""
    kept = remove_repeated_passages(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
