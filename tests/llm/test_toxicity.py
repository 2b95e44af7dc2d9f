"""Toxicity scores on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from replyscope.llm import toxicity
from replyscope.llm.languages import held_out
from replyscope.llm.toxicity import THRESHOLD, learn_toxicity, score_toxicity

# Invented words that stand for insults in two invented languages.
BAD = {"aa": ["grobbel", "snarzo"], "bb": ["vlekku", "plimfa"]}


def made_up_rows(n):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        words = [f"{lang[0]}{rng.randrange(300)}" for _ in range(rng.randint(3, 60))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(BAD[lang]) + rng.choice(["", "s", "en"]))
        rows.append((i, " ".join(words), lang, toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_rows(1500)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows] + [(3, None), (99999, 1)], "doc_id long, toxic int")
    odd = spark.createDataFrame([(-1, None, None), (None, "", "aa"), (-2, "a1 " * 50_000, None)], docs.schema)
    model = learn_toxicity(docs, labels.filter(~held_out()))
    got = {r.doc_id: r for r in score_toxicity(docs.union(odd), model).withColumn("held_out", held_out()).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got.values())
    tested = [(r[3], got[r[0]].score >= THRESHOLD) for r in rows if got[r[0]].held_out]
    assert sum(t == p for t, p in tested) >= 0.95 * len(tested)
    assert all(got[i].score < THRESHOLD for i in (-1, None, -2))


def test_all_labelled_texts_count_however_many_tasks_learn(spark, monkeypatch):
    """An insult that only a few of very many texts hold is learned, too."""
    monkeypatch.setattr(toxicity, "TASK_DOCUMENTS", 700)
    rows = made_up_rows(3000)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    learned = []
    monkeypatch.setattr(toxicity, "_new_weights", lambda seen, sizes, make=toxicity._new_weights: learned.append(sizes) or make(seen, sizes))
    model = learn_toxicity(docs, labels.filter(~held_out()))
    assert 0.5 * len(rows) < learned[0].sum() < 0.62 * len(rows)  # three quarters of three quarters
    got = {r.doc_id: r.score >= THRESHOLD for r in score_toxicity(docs, model).filter(held_out()).collect()}
    assert sum(got[r[0]] == r[3] for r in rows if r[0] in got) >= 0.95 * len(got)


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert score_toxicity(docs, model).count() == 1
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_what_tasks_send_does_not_grow_with_the_texts(spark, monkeypatch):
    """However many texts there are, only so many tasks learn, each from lot after lot of them."""
    monkeypatch.setattr(toxicity, "TASK_DOCUMENTS", 200)
    monkeypatch.setattr(toxicity, "TASKS", 2)
    rows = made_up_rows(3000)
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    sent, trained = [], []

    def summed(rows, work, real=toxicity._summed):
        sent.append(rows.rdd.getNumPartitions())
        found = real(rows, work)
        trained.extend(found["rows"] if "rows" in found else [])
        return found

    monkeypatch.setattr(toxicity, "_summed", summed)
    model = learn_toxicity(docs, labels.filter(~held_out()))
    assert max(sent) == 2
    assert len(set(trained)) == 1 and 0.5 * len(rows) < trained[0] < 0.62 * len(rows)  # every text in every round
    got = {r.doc_id: r.score >= THRESHOLD for r in score_toxicity(docs, model).filter(held_out()).collect()}
    assert sum(got[r[0]] == r[3] for r in rows if r[0] in got) >= 0.95 * len(got)


def test_lots_hold_every_row_once():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(low, low + size))}) for low, size in ((0, 5), (5, 0), (5, 20_000), (20_005, 3))]
    lots = list(toxicity._lots(iter(batches)))
    assert [len(lot) for lot in lots] == [8000, 8000, 4008]
    assert [n for lot in lots for n in lot.column("n").to_pylist()] == list(range(20_008))


def test_bars_are_counted_over_a_few_texts_at_a_time():
    """All texts count, but the network never holds its responses to more than one small lot."""
    read = []

    class Recorded(toxicity.ToxicityModel):
        def logits(self, whole, head, first):
            read.append(len(first) - 1)
            return super().logits(whole, head, first)

    rows = made_up_rows(1050)
    table = pa.table({"text": [r[1] for r in rows], "toxic": [r[3] for r in rows]})
    base = toxicity._network(toxicity._new_weights(np.zeros((2, 2 * toxicity.BUCKETS)), np.array([1, 1])))
    model = Recorded(base.embedding, base.filters, base.filter_bias, base.output, base.bias)
    found = toxicity.logit_counts(model, table)
    assert sum(read) == len(rows) and max(read) <= toxicity.BATCH_DOCUMENTS
    assert found.sum(axis=(0, 2)).tolist() == [sum(r[3] == label for r in rows) for label in (0, 1)]
    whole, head, first = toxicity._hashed_lots(table.column("text").chunk(0))
    at = np.clip((base.logits(whole, head, first) + 32) / toxicity.LOGIT_STEP, 0, toxicity.LOGIT_BINS - 1).astype(int)
    assert (found.sum(axis=(0, 1)) == np.bincount(at, minlength=toxicity.LOGIT_BINS)).all()
