"""Word positions and word hashes of many texts at once, on the raw UTF-8 bytes.

Operators that look at every word of a corpus (shingles, windows, hashed
embeddings) share these array routines: one pass finds all words of an Arrow
batch, and prefix sums give the hash of any word or run of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 18

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)

IDENTITY = np.arange(256, dtype=np.uint8)
LOWER_ASCII = IDENTITY.copy()
LOWER_ASCII[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags of the 256 byte values that belong to words: all but the given inclusive ranges."""
    flags = np.ones(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = False
    return flags


# Words end at a blank or one of the control characters from tab to carriage return.
UNSPACED = byte_class((0x09, 0x0D), (0x20, 0x20))


@dataclass
class Words:
    """Words of some texts: byte spans in ``data``, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # per text, the index of its first word; one more entry for the end

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes, or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and the offset of each; a null counts as empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1] - offsets[0], offsets[0])
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, in_word: np.ndarray = UNSPACED, fold: np.ndarray = IDENTITY) -> Words:
    """Find all words; ``fold`` maps bytes first (for example to lower case)."""
    data, offsets = text_bytes(texts)
    if fold is not IDENTITY:
        data = fold[data]
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def joined(words: Words) -> Words:
    """The same words with exactly one blank after each, so that a run of words is one slice."""
    sizes = words.ends - words.starts
    keep = np.zeros(len(words.data) + 2, np.int8)
    keep[words.starts] += 1
    keep[words.ends] -= 1
    inside = np.cumsum(keep[:-2]).astype(bool)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1].astype(np.int64)
    out = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    gaps = np.zeros(len(out), bool)
    gaps[starts + sizes] = True
    out[~gaps] = words.data[inside]
    return Words(out, starts, starts + sizes, words.first)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i < n."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        tables = []
        for value in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, value, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        have = (tables[0], tables[1])
        if size <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal sequences have equal hashes wherever they lie."""
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _power_table(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of each word's bytes.

    Every byte adds a mixed value of itself and its place in the word, so words that repeat a
    pattern have hashes as different as any others.
    """
    if not len(words.starts):
        return np.empty(0, np.uint64)
    sizes = words.ends - words.starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    values = (place.astype(np.uint64) << np.uint64(8)) + words.data[place + np.repeat(words.starts, sizes)]
    return mix(np.add.reduceat(mix(values + np.uint64(1)), first) + sizes.astype(np.uint64))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int | np.ndarray, base: int = WORD_BASES[0]) -> np.ndarray:
    """Hash of the ``length`` words from each start, given the words' hashes."""
    return span_hashes(hashes, starts, starts + length, base)


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Indices of the words where a window of ``length`` words of one text begins."""
    n = int(first[-1]) if len(first) else 0
    fits = np.ones(n + 1, bool)
    ends = first[1:]
    for back in range(length - 1):
        at = ends - 1 - back
        fits[at[at >= first[:-1]]] = False
    return np.flatnonzero(fits[:n])
