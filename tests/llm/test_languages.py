"""Language predictions on held-out made-up texts."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from replyscope.llm.languages import (
    held_out,
    identify_languages,
    learn_languages,
    letter_words,
    sample_languages,
    usual_known_shares,
)

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ru"], "bb": ["sch", "ung", "ei", "ost", "ber"], "cc": ["ção", "ñe", "ué", "io", "ra"]}


def made_up_texts(n):
    rng = random.Random(8)
    word = lambda lang: "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
    return [(i, lang, " ".join(word(lang) for _ in range(rng.randint(2, 30)))) for i in range(n) for lang in [rng.choice([*SYLLABLES])]]


def test_held_out_texts_are_recognised_and_odd_ones_are_defined(spark):
    rows = made_up_texts(600)
    odd = [(-1, None, None), (-2, "aa", ""), (-3, None, "123 !?"), (None, None, "kalomi taru"), (-4, None, "kalomi taru " * 20_000)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, lang string, text string").withColumn("lang_score", F.lit("clash"))
    model = learn_languages(docs.filter(~held_out()))
    got = identify_languages(docs.withColumn("held_out", held_out()), model).collect()
    assert len(got) == len(rows) + len(odd)
    tested = [r for r in got if r.held_out and r.doc_id >= 0]
    assert {r.doc_id for r in tested} == {i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.lang_score <= 1 for r in got)
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert [by_id[i] for i in (-1, -2, -3, None, -4)] == ["und", "und", "und", "aa", "aa"]


def test_unseen_words_fall_back_to_their_longest_known_grams(spark):
    rows = [(1, "xx", "tomato potato"), (2, "yy", "brücke lücke")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    assert model.evidence("stomato").argmax() == 0 and model.evidence("zücken").argmax() == 1
    assert not model.evidence("漢字").any()


def test_nothing_learned_means_no_language(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    model = learn_languages(docs)
    assert [tuple(r)[3:] for r in identify_languages(docs, model).collect()] == [("und", 0.0)]
    assert identify_languages(docs.limit(0), model).count() == 0


def test_rare_languages_are_learned_beside_frequent_ones(spark):
    rows = [(i, "xx", f"tomato potato number {i}") for i in range(3000)] + [(5000, "yy", "brücke lücke")]
    labelled = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    n = {r.lang: r["count"] for r in sample_languages(labelled, 100).groupBy("lang").count().collect()}
    assert n["yy"] == 1 and 50 < n["xx"] < 150
    assert learn_languages(labelled, documents=100).languages == ["xx", "yy"]


def test_all_labelled_documents_count(spark):
    # Made up: all but the first 21,000 documents have words of their own.
    rows = spark.range(30_000).selectExpr("id AS doc_id", "'xx' AS lang", "if(id < 21000, 'tomato', concat('tomato ', repeat('k', int(id % 9 + 1)))) AS text")
    model = learn_languages(rows)
    assert sum(model.words.rows[w] >= 0 for w in ["tomato", *["k" * n for n in range(1, 10)]]) == 10
    counts = learn_languages(rows.filter("doc_id < 5000"))
    half = rows.select("doc_id", "lang", F.when(F.col("doc_id") % 1000 < 501, "tomato").otherwise("tomato unseen").alias("text"))
    assert usual_known_shares(half, counts) == {"xx": 1.0}
    assert usual_known_shares(half.filter("doc_id % 1000 > 2"), counts) == {"xx": 0.5}


def test_numerals_are_no_letters():
    assert letter_words("½ ² ① Ⅷ 12 ٣ _ -") == []
    assert letter_words("a½b élan Ⅷ 中文") == ["a", "b", "élan", "中文"]
