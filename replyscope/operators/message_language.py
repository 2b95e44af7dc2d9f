"""Tells the language of short messages from the words of labelled ones.

Every known word votes for the languages it was seen in, by its relative frequency in each,
so that a language with many messages has no louder voice. Messages without a known word are
judged by their letters, and those without known letters get the most frequent language.
Names that start with ``@`` and the case of letters play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replyscope.session import materialize

UNITS = {"word": r"\p{L}[\p{L}\p{M}]*", "letter": r"\p{L}"}
# Votes are whole numbers, so that their sum does not depend on the order of rows.
WHOLE_VOTE = 1 << 20


def spoken_text(text: str) -> Column:
    """The text in lower case without words that start with ``@``."""
    return F.lower(F.regexp_replace(F.col(text), r"(?<!\S)@\S*", " "))


def _units(texts: DataFrame, kind: str) -> DataFrame:
    found = F.regexp_extract_all("spoken", F.lit(UNITS[kind]), F.lit(0))
    return texts.withColumn("unit", F.explode(found)).drop("spoken")


def learn_votes(labelled: DataFrame) -> DataFrame:
    """Votes ``(kind, unit, lang, vote)`` from messages with ``text`` and ``lang``."""
    texts = labelled.select("lang", spoken_text("text").alias("spoken"))
    counts = None
    for kind in UNITS:
        part = _units(texts, kind).groupBy(F.lit(kind).alias("kind"), "unit", "lang").agg(F.count("*").alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    counts = materialize(counts)
    totals = counts.groupBy("kind", "lang").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, ["kind", "lang"]).withColumn("rate", F.col("n") / F.col("total"))
    # One row per language at most meets here, however frequent the unit is.
    shares = rates.groupBy("kind", "unit").agg(F.sort_array(F.collect_list(F.struct("lang", "rate"))).alias("rates"))
    total = F.aggregate("rates", F.lit(0.0), lambda acc, r: acc + r["rate"])
    return materialize(
        shares.withColumn("total", total)
        .select("kind", "unit", "total", F.inline("rates"))
        .select("kind", "unit", "lang", F.round(F.col("rate") / F.col("total") * WHOLE_VOTE).cast("long").alias("vote"))
    )


def message_languages(messages: DataFrame, votes: DataFrame, usual: str | None) -> DataFrame:
    """``(id, lang)`` for every row of ``messages`` (``id``, ``text``); ids are distinct.

    ``lang`` is null for a null text and for one without letters outside ``@`` words. ``usual`` is
    the language of messages in letters that no labelled message has.
    """
    texts = messages.select("id", spoken_text("text").alias("spoken"))
    written = texts.where(F.col("spoken").rlike(r"\p{L}"))
    found, left = [], written
    for kind in UNITS:
        known = votes.where(F.col("kind") == kind).drop("kind")
        tally = _units(left, kind).join(known, "unit").groupBy("id", "lang").agg(F.sum("vote").alias("votes"))
        # Equal votes go to the language that sorts last.
        best = materialize(tally.groupBy("id").agg(F.max_by("lang", F.struct("votes", "lang")).alias("lang")))
        found.append(best)
        left = left.join(best, "id", "left_anti")
    found.append(left.select("id", F.lit(usual).cast("string").alias("lang")))
    judged = found[0].unionByName(found[1]).unionByName(found[2])
    return messages.select("id").join(judged, "id", "left")


def language_accuracy(labelled: DataFrame, votes: DataFrame, usual: str | None) -> DataFrame:
    """Per language of ``labelled`` (``id``, ``text``, ``lang``): messages with letters, and the share told right."""
    told = message_languages(labelled, votes, usual).where(F.col("lang").isNotNull())
    return (
        labelled.select("id", F.col("lang").alias("true_lang"))
        .join(told, "id")
        .groupBy(F.col("true_lang").alias("lang"))
        .agg(F.count("*").alias("n_messages"), F.avg((F.col("lang") == F.col("true_lang")).cast("int")).alias("accuracy"))
    )
