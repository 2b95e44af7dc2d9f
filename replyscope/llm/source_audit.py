"""How far the sources of a corpus diverge in their choice of words, language by language.

A term's probability in a source depends only on how often it occurs there. So two sources
are compared by a joint table: how many terms occur ``a`` times in the one and ``b`` times in
the other. With one 0/1 column for every source and count, and one row for every term, all
joint tables at once are the matrix's transpose times the matrix. Terms are dealt into blocks;
each block's product is exact, is priced where it was made, and leaves one number for every
two sources. Terms that a source lacks need no columns: their part follows from totals.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replyscope.session import materialize
from replyscope.sources.tables import read_table

MIN_DOCUMENTS = 30  # a language keeps the terms that at least so many of its documents use
TOP_TERMS = 50  # terms reported of every source
BLOCK_TERMS = 512  # terms multiplied together
BLOCK_COLUMNS = 1024  # columns of one matrix product
SHARES = 32  # tasks that compare the counts of one language with its sources
REMEMBERED = 300_000  # counts that a task holds before it passes them on
PART_BYTES = 1 << 20  # bytes of a long text split into words together

# Letters to lower case, other ASCII to blanks; bytes of other characters stay.
WORD_BYTES = bytes(b | 32 if chr(b | 32).isalpha() and b < 128 and b > 64 else 32 if b < 128 else b for b in range(256))


def text_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, repeats included, in lists of bounded size."""
    data = (text or "").encode().translate(WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PART_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, n_docs)``: occurrences and documents, counted in parts that still need adding up."""

    def rows(occurrences: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in occurrences.items():
            terms, used = list(counts), documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                 pa.array([used[t] for t in terms], pa.int64())],
                ["lang", "source", "term", "n", "n_docs"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts, seen = occurrences[lang, source], set()
                held -= len(counts)
                for terms in text_terms(text):
                    counts.update(terms)
                    seen.update(terms)
                documents[lang, source].update(seen)
                held += len(counts)
                if held > REMEMBERED:
                    yield from rows(occurrences, documents)
                    occurrences.clear()
                    documents.clear()
                    held = 0
        yield from rows(occurrences, documents)

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, n_docs long"
    )


def probability(n: str | Column, base: str | Column) -> Column:
    """A term's smoothed share in billionths, from its count and the smoothed total; null where nothing is kept."""
    n, base = (F.col(c) if isinstance(c, str) else c for c in (n, base))
    parts = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 5).cast("decimal(20,0)")
    return F.call_function("div", parts, F.nullif(base, F.lit(0)).cast("decimal(20,0)")) + 1


def _block_products(block: pa.Table, width: int) -> pa.Table:
    """What the terms that two sources share add to the sources' distance, for every two sources of one block."""
    terms = np.unique(block.column("term").to_numpy(zero_copy_only=False), return_inverse=True)[1]
    names, sources = np.unique(block.column("source").to_numpy(zero_copy_only=False), return_inverse=True)
    levels = np.stack([sources, block.column("n").to_numpy()], axis=1)
    levels, first, column = np.unique(levels, axis=0, return_index=True, return_inverse=True)
    ones = np.zeros((int(terms.max()) + 1, len(levels)), np.float32)
    ones[terms, column.reshape(-1)] = 1
    p, absent = (block.column(c).to_numpy()[first] for c in ("p", "p_absent"))
    shared = np.zeros((len(names), len(names)), np.int64)
    cuts = range(0, len(levels), width)
    for i in cuts:
        a = slice(i, i + width)
        rows, row_starts = np.unique(levels[a, 0], return_index=True)
        for j in cuts:
            b = slice(j, j + width)
            columns, column_starts = np.unique(levels[b, 0], return_index=True)
            joint = (ones[:, a].T @ ones[:, b]).astype(np.int64)
            # The totals count a shared term as absent from either source; put that right here.
            price = np.abs(p[a, None] - p[b]) - np.abs(p[a, None] - absent[b])
            price += np.abs(absent[a, None] - absent[b]) - np.abs(absent[a, None] - p[b])
            sums = np.add.reduceat(np.add.reduceat(joint * price, row_starts, axis=0), column_starts, axis=1)
            shared[np.ix_(rows, columns)] += sums
    x, y = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = block.column("lang")[0].as_py()
    return pa.table({
        "lang": pa.array([lang] * len(x), pa.string()), "source": pa.array(names[x], pa.string()),
        "item": pa.array(names[y], pa.string()), "value": pa.array(shared[x, y], pa.int64()),
    })


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed differences between every two sources of a language."""
    width = BLOCK_COLUMNS
    blocks = F.pmod(F.xxhash64("term"), F.greatest(F.ceil(F.col("n_kept") / BLOCK_TERMS), F.lit(1)))
    shared = (
        counts.select("lang", "source", "term", "n", "p", "p_absent", blocks.alias("block"))
        .groupBy("lang", "block")
        .applyInArrow(lambda block: _block_products(block, width), "lang string, source string, item string, value long")
    )
    others = groups.select(
        "lang", F.col("source").alias("item"), F.col("p_absent").alias("q_absent"), F.col("n_terms").alias("item_terms")
    )
    # Every term of the one source against its absence from the other, by levels of equal counts.
    levels = counts.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    # A language may hold most levels, so each is dealt out over several tasks.
    dealt = others.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    lone = (
        levels.withColumn("share", F.pmod(F.xxhash64("source", "p"), F.lit(SHARES)).cast("int"))
        .join(dealt, ["lang", "share"])
        .filter("source != item")
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("n") * F.abs(F.col("p") - F.col("q_absent"))).alias("value"))
    )
    lone = materialize(lone)
    neither = groups.join(others, "lang").filter("source != item").select(
        "lang", "source", "item",
        F.coalesce(
            (F.col("n_kept") - F.col("n_terms") - F.col("item_terms")) * F.abs(F.col("p_absent") - F.col("q_absent")),
            F.lit(0),
        ).cast("long").alias("value"),
    )
    mirrored = lone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    parts = shared.union(lone).union(mirrored).union(neither)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of every language by the probabilities of its terms.

    Rows ``(lang, source, part, item, value, rank)``: part ``pair`` gives the source's distance
    to every other source, part ``term`` the terms that it uses more than its language does.
    Null texts, languages and sources count as empty ones. A source without terms is compared
    like any other; if a language keeps no term, its distances are 0. Repeated rows count as
    often as they occur; other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    # Of every term one row, with an entry for each source that uses it.
    kept = materialize(
        found.groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .filter(F.col("n_docs") >= min_documents)
    )
    languages = kept.groupBy("lang").agg(F.count("*").alias("n_kept"), F.sum("n_lang").alias("lang_total"))
    uses = kept.select("lang", "term", "n_lang", F.explode("uses").alias("use")).select("lang", "term", "n_lang", "use.*")
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("n_terms"))
    zero = F.lit(0).cast("long")
    groups = (
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "n_terms", "n_kept", "lang_total")])
        .withColumn("base", F.col("total") + 5 * F.col("n_kept"))
        .withColumn("lang_base", F.col("lang_total") + 5 * F.col("n_kept"))
        .withColumn("p_absent", probability(zero, "base"))
    )
    groups = materialize(groups)
    priced = materialize(
        uses.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "n", "n_kept", "p_absent",
            probability("n", "base").alias("p"), probability("n_lang", "lang_base").alias("q"),
        )
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(priced, groups).withColumn("rank", F.row_number().over(order))
    terms = (
        priced.filter("p > q")
        .select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top_terms)
    )
    columns = ("lang", "source", "part", "item", "value", "rank")
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(
        terms.withColumn("part", F.lit("term")).select(*columns)
    )


def document_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """Distances between the sources of the stored documents, and the terms that stand out in each."""
    return source_divergence(read_table(spark, base, "documents"))
