"""Cleans a corpus of documents for training and encodes it.

Each stage is a function of the session, the documents that its predecessor kept, and the
folder of the stored tables. ``run`` applies them in order; what a stage keeps is written to
the shared folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.llm.contamination import contamination
from replyscope.llm.languages import UNKNOWN, held_out, identify_languages, learn_languages, usual_known_shares
from replyscope.llm.near_duplicates import near_duplicate_groups
from replyscope.llm.repeated_lines import drop_repeated_lines
from replyscope.llm.tokens import encode_and_decode
from replyscope.session import new_work_dir
from replyscope.sources.tables import read_table

# Below this probability no language is taken as recognised.
LANGUAGE_SCORE = 0.5
# A document needs this part of the share of known words that is usual in its language. On kept-out
# documents the lowest share was above half of the usual one; texts in five untaught languages had less.
KNOWN_PART = 0.5
# So many words may be unknown in any document: a few names alone do not make another language.
FORGIVEN_WORDS = 4


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The rows with only the ``used`` columns in the open, and what selects all columns again.

    A stage may then add columns of any name without overwriting one of the input's.
    """
    others = [c for c in docs.columns if c not in used]
    hidden = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    back = [F.col(c) if c in used else F.col(f"others.c{others.index(c)}").alias(c) for c in docs.columns]
    return docs.select(*used, hidden.alias("others")), back


def keep_recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters (null and empty ones too) and those in no language that the labelled ones teach.

    A language without kept-out documents to compare with has no bar for known words. Where no
    document is labelled, languages can't be told apart and all documents stay. Repeated rows are
    judged each.
    """
    docs, columns = set_aside(docs, "doc_id", "text", "lang")
    model = learn_languages(docs.filter(~held_out()))
    if not model.languages:
        return docs.select(columns)
    found = identify_languages(docs, model, count_words=True)
    recognised = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LANGUAGE_SCORE)
    for lang, usual in usual_known_shares(docs.filter(held_out()), model).items():
        enough = F.col("lang_known") >= KNOWN_PART * usual * (F.col("lang_words") - FORGIVEN_WORDS)
        recognised &= (F.col("lang_pred") != lang) | enough
    return found.filter(recognised).select(columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents repeat; the newest document keeps them.

    All rows stay. A null text becomes an empty one; repeated rows keep their lines together.
    """
    docs, columns = set_aside(docs, "doc_id", "text", "n_chars")
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def number_rows(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The rows with a ``row_key`` of their own, stored so that every later read sees the same keys.

    Also returns what selects the input's columns again.
    """
    folder = new_work_dir(docs.sparkSession, "corpus-rows")
    rows, columns = set_aside(docs, "doc_id", "text")
    rows.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), columns


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest id, or any if none has an id.

    Texts without words, null ones too, are near duplicates of each other, and so are repeated rows.
    """
    rows, columns = number_rows(docs)
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that hold passages of benchmark items, whatever their ids. Null and empty texts hold none."""
    rows, columns = number_rows(docs)
    found = contamination(rows.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    bad = found.filter("contaminated").select(F.col("doc_id").alias("row_key"))
    return rows.join(bad, "row_key", "left_anti").select(columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left, their number, and the text that they decode to.

    Only ``doc_id`` stays of the input's columns. A null or empty text has no ids.
    """
    return encode_and_decode(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", keep_recognised_languages),
    ("lines", drop_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return what the last one gives."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
