"""The stages together on a small made-up corpus."""

from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, tmp_path):
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "re", "so"], k=rng.randint(2, 5))) for _ in range(n))
    line, item = "a line of more than forty characters that many documents hold", words(15)
    rows = [(i, words(120)) for i in range(40)]
    rows += [(100 + i, f"{words(100)}\n{line}") for i in range(6)]
    rows += [(200, rows[0][1]), (201, f"{words(60)} {item} {words(60)}"), (202, "123 !!"), (203, None), (204, "")]
    base = str(tmp_path)
    documents(rows).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    assert set(got) == {*range(40), *range(100, 106)}
    assert [i for i, r in got.items() if "forty" in r.decoded] == [105]
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in got.values())


def test_stages_return_the_columns_they_were_given(spark, documents, tmp_path):
    docs = documents([(1, "some words here"), (None, "other words"), (1, "words of a third kind")])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            kept = stage(spark, rows, str(tmp_path))
            assert kept.columns == docs.columns, name
            assert kept.count() == rows.count(), name


def test_rows_are_judged_one_by_one_whatever_their_ids(spark, documents, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copied, unnamed, alone = "a text that was copied", "copies without any id", "nothing like the others at all"
    rows = [(7, copied), (7, copied), (None, copied), (9, copied), (None, unnamed), (None, unnamed), (7, alone)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), str(tmp_path))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(copied, 7), (unnamed, None), (alone, 7)]
    rows = [(None, f"see {item}"), (None, alone), (3, item), (3, copied)]
    kept = corpus_pipeline.drop_contaminated(spark, documents(rows), str(tmp_path))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(copied, 3), (alone, None)]


def test_long_texts_in_untaught_languages_go(spark, tmp_path):
    # Made-up documents: random words of two taught languages, and ordinary sentences in others.
    rng, taught = random.Random(4), {"en": "the of and to in is that it was for on with as at by", "es": "el la de que y en un los se del las por con una su"}
    rows = [(i, " ".join(rng.choices(words.split(), k=60)), lang) for i in range(80) for lang, words in taught.items()]
    others = [
        "La mattina seguente il sole era alto quando Marco decise di uscire di casa per andare al mercato con sua sorella. ",
        "De volgende ochtend stond de zon hoog toen Marco besloot om het huis te verlaten en naar de markt te gaan. ",
        "Kadut olivat täynnä ihmisiä, jotka puhuivat ja nauroivat, ja lapset juoksivat kojujen välissä koko päivän. ",
    ]
    rows += [(1000 + i, text * 20, None) for i, text in enumerate(others)] + [(2000, "Marco Rossi", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_recognised_languages(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {*range(80), 2000}
