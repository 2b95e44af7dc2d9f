"""Languages of short messages: small made-up texts, and accuracy on labelled messages kept out of learning."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from replyscope.operators.message_language import learn_votes, message_languages
from replyscope.plans.wall_jobs import wall_customer_posts, wall_post_languages


def test_words_then_letters_then_the_usual_language(spark):
    labelled = spark.createDataFrame(
        [("@brand the app is slow", "en")] * 5 + [("la aplicación es lenta", "es"), ("アプリ が 遅い", "ja"), (None, "fr")],
        "text string, lang string",
    )
    texts = {
        1: "THE app",
        2: "@the @app es lenta",
        3: "アプリが",  # known letters, unknown word
        4: "спасибо",  # letters that were never seen
        5: "@brand 123 !",
        6: "",
        7: None,
        8: "la la la app",
    }
    messages = spark.createDataFrame(list(texts.items()), "id long, text string")
    got = {r["id"]: r["lang"] for r in message_languages(messages, learn_votes(labelled), "en").collect()}
    assert got == {1: "en", 2: "es", 3: "ja", 4: "en", 5: None, 6: None, 7: None, 8: "es"}


def test_nothing_to_learn_from(spark):
    votes = learn_votes(spark.createDataFrame([], "text string, lang string"))
    messages = spark.createDataFrame([(1, "hello")], "id long, text string")
    assert [tuple(r) for r in message_languages(messages, votes, None).collect()] == [(1, None)]


def test_wall_posts_have_a_language_and_kept_out_messages_are_told_right(spark, sf001):
    out = tempfile.mkdtemp(prefix="languages-")
    told = wall_post_languages(spark, sf001, out)
    posts = wall_customer_posts(spark, sf001)
    both = told.join(posts, "post_id")
    assert told.count() == both.count() > 0
    assert both.groupBy("post_text").agg(F.count_distinct("lang").alias("n")).where("n > 1").count() == 0
    accuracy = spark.read.parquet(f"{out}/wall_post_language_accuracy/v=*").collect()
    right = sum(r["n_messages"] * r["accuracy"] for r in accuracy)
    assert right / sum(r["n_messages"] for r in accuracy) > 0.95
