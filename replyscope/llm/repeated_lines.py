"""Drops lines that many documents repeat, with levelled sorted runs of line hashes.

The runs list the lines that some document already keeps. Documents come in batches, newest
first: the lines of a batch are anti-joined with the runs, those left over belong to the batch,
and their hashes become a run of their own. When a level holds ``FANOUT`` runs, they are merged
into one run of the next level, so a batch reads few runs however many came before it.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.session import materialize, new_work_dir
from replyscope.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 3
FANOUT = 2

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Sorted runs of line hashes ``(h1, h2)`` on levels, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, hashes: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        hashes.repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def hashes(self) -> DataFrame | None:
        """All hashes of all runs, or None before the first run."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths) if paths else None

    def admit(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose hashes no run holds yet, and store these hashes as a run."""
        held = self.hashes()
        fresh = materialize(lines.join(held.hint("merge"), ["h1", "h2"], "left_anti") if held is not None else lines)
        self._write(fresh.select("h1", "h2").distinct(), 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged, self.levels[level] = self.levels[level], []
                self._write(self.spark.read.parquet(*merged), level + 1)
        return fresh


def line_key(line: Column) -> Column:
    """What makes lines equal: no blanks at the ends, and A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _repeated_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Places ``(doc_id, text_hash, line, h1, h2)`` of the long lines that enough documents hold."""
    lines = docs.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    keys = lines.select("doc_id", "text_hash", "line", line_key(F.col("content")).alias("key"))
    # Two hashes with different seeds stand for a line's text.
    places = materialize(
        keys.filter(F.length("key") >= min_chars).select(
            "doc_id", "text_hash", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
        )
    )
    once = places.select("h1", "h2", "doc_id").distinct()
    # Stored, so that adaptive execution can split the places of a line that very many documents hold.
    common = materialize(once.groupBy("h1", "h2").count().filter(F.col("count") >= min_documents).select("h1", "h2"))
    return materialize(places.join(common, ["h1", "h2"]))


def _kept_places(places: DataFrame, batches: int) -> DataFrame:
    """For each repeated line, the document with the largest id that holds it: ``(h1, h2, doc_id)``."""
    spark = places.sparkSession
    bounds = places.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    newest_first = sorted(set(bounds), reverse=True)
    runs, kept = LineRuns(spark, new_work_dir(spark, "line-runs")), []
    for above, upto in zip([*newest_first, None], [None, *newest_first]):
        batch = places
        if above is not None:
            batch = batch.filter(F.col("doc_id") > above)
        if upto is not None:
            batch = batch.filter(F.col("doc_id") <= upto)
        kept.append(runs.admit(batch.groupBy("h1", "h2").agg(F.max("doc_id").alias("doc_id"))))
    return reduce(DataFrame.union, kept)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """Drop long lines found in many documents, except in the document with the largest id.

    Lines are compared without blanks at their ends and with A to Z in lower case; only those of
    at least ``min_chars`` code points found in at least ``min_documents`` documents are dropped.
    Returns the input's rows and columns with ``text`` rewritten, plus ``lines_before`` and
    ``lines_dropped``. A null text counts as one empty line and becomes empty. Rows that share an
    id count as one document and keep their lines together; all rows without an id count as one
    document older than every other.
    """
    docs = docs.drop("lines_before", "lines_dropped")
    oldest = F.lit(-(1 << 63)).cast("long")
    keyed = docs.select(
        *[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(docs.columns)],
        F.coalesce(F.col("doc_id").cast("long"), oldest).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    places = _repeated_lines(keyed.select("doc_id", "text", "text_hash"), min_chars, min_documents)
    kept = _kept_places(places, batches)
    dropped = (
        places.join(kept, ["h1", "h2", "doc_id"], "left_anti")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("line").alias("dropped"))
    )
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rewritten = (
        keyed.join(dropped, ["doc_id", "text_hash"], "left")
        .withColumn("lines", lines)
        .withColumn(
            "text",
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
            ),
        )
    )
    names = [F.col("text") if c == "text" else F.col(f"in_{i}").alias(c) for i, c in enumerate(docs.columns)]
    return rewritten.select(
        *names,
        F.size("lines").cast("long").alias("lines_before"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("lines_dropped"),
    )


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every stored document without repeated lines, as line counts and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
