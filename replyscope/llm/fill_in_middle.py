"""Fill-in-the-middle training texts: a document is cut twice and its middle moved to the end.

A model that reads the prefix and the suffix first learns to write what belongs between
them. Cuts fall between units (a run of ASCII letters, or any other single character), so
no word is cut. They are chosen by rank among the text's units and found in an indexable
skip list: every lane tells how many units and how many characters a step passes, so the
way down the lanes leads to the exact character without listing the units.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.words import text_slices
from replyscope.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Of a hundred texts so many are rearranged; of a hundred rearranged ones so many begin with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1

NODE_CHARS = 64  # characters that one step of the lowest lane passes
FANOUT = 8  # steps of a lane that one step of the next lane passes
PART_CHARS = 1 << 20  # characters looked at together while the lanes are built


def _is_letter(char: str) -> bool:
    return "a" <= char <= "z" or "A" <= char <= "Z"


class UnitSkipList:
    """The units of one text, addressed by rank; memory is a small part of the text's."""

    def __init__(self, text: str):
        self.text = text
        units, after_letter = [], False
        for start in range(0, len(text), PART_CHARS):
            codes = np.frombuffer(text[start : start + PART_CHARS].encode("utf-32-le"), np.uint32)
            letters = (codes | 32) - np.uint32(97) < 26
            begins = ~letters
            begins[1:] |= ~letters[:-1]
            begins[0] |= not after_letter
            after_letter = bool(letters[-1])
            units.append(np.add.reduceat(begins, np.arange(0, len(codes), NODE_CHARS), dtype=np.int64))
        lane = np.concatenate(units) if units else np.zeros(0, np.int64)
        widths = np.full(len(lane), NODE_CHARS, np.int64)
        self.n_units = int(lane.sum())
        self.lanes = [(lane.tolist(), widths.tolist())]
        while len(lane) > FANOUT:
            steps = np.arange(0, len(lane), FANOUT)
            lane, widths = np.add.reduceat(lane, steps), np.add.reduceat(widths, steps)
            self.lanes.append((lane.tolist(), widths.tolist()))

    def position(self, rank: int) -> int:
        """Characters before the unit of this rank; the text's length for a rank after the last."""
        if rank >= self.n_units:
            return len(self.text)
        node = at = 0
        for units, widths in reversed(self.lanes):
            node *= FANOUT
            while units[node] <= rank:
                rank -= units[node]
                at += widths[node]
                node += 1
        after_letter = at > 0 and _is_letter(self.text[at - 1])
        while True:
            letter = _is_letter(self.text[at])
            if not (letter and after_letter):
                if rank == 0:
                    return at
                rank -= 1
            after_letter = letter
            at += 1


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers that depend only on the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, numbers: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """``(units, form, prefix characters, middle characters, output)`` of one text."""
    units = UnitSkipList(text)
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or numbers[2] % 100 >= REARRANGED_PERCENT:
        return units.n_units, PLAIN, None, None, text
    ranks = sorted(number % (units.n_units + 1) for number in numbers[:2])
    low, high = map(units.position, ranks)
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if numbers[3] % 100 < SUFFIX_FIRST_PERCENT:
        form, output = SUFFIX_FIRST, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = PREFIX_FIRST, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return units.n_units, form, low, high - low, output


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Rearrange every text.

    Returns one row per input row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. A text stays ``plain`` if it is empty or null, if it
    already holds one of the marks, or by its draw; the two widths are then null. Rows without
    an id share one draw; repeated rows get equal results. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                ids = part.column("doc_id").to_pylist()
                rows = [rearrange(t or "", draws(i, seed)) for i, t in zip(ids, part.column("text").to_pylist())]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string()),
                     pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                    ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that an output was made from. The marks are unambiguous, as no rearranged text holds one."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    body = F.substr(output, F.lit(len(PREFIX) + 1))

    def parts(second: str) -> tuple[Column, Column, Column]:
        first = F.split(body, second, 2)
        rest = F.split(F.get(first, F.lit(1)), MIDDLE, 2)
        return F.get(first, F.lit(0)), F.get(rest, F.lit(0)), F.get(rest, F.lit(1))

    prefix, suffix, middle = parts(SUFFIX)
    by_prefix = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = parts(PREFIX)
    return F.when(form == PLAIN, output).when(form == PREFIX_FIRST, by_prefix).otherwise(F.concat(prefix, middle, suffix))


def document_infilling(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every stored document's rearranged text and of the text restored from it."""
    return fill_in_middle(read_table(spark, base, "documents")).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
