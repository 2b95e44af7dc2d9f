"""Source divergence against plain loops over all terms and sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from replyscope.llm import source_audit
from replyscope.llm.source_audit import source_divergence, text_terms

COLUMNS = "doc_id long, text string, lang string, source string, item string, value int"


def terms_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute(rows, min_documents, top):
    used, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms_of(text))
        used[lang].update(set(terms_of(text)))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in used[lang].items() if n >= min_documents]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def chances(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: chances(counts[lang, s]) for s in sources}, chances(whole)
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            stand_out = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", stand_out)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (value, item) in enumerate(found[: top if part == "term" else None], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def sample_rows(n):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Wort", "été", "x", "Ünder", "go") for b in "abcdefghijkl"]
    rows = []
    for i in range(n):
        text = "-".join(rng.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 60)))
        source = rng.choice(["big"] * 5 + ["s1", "s2", "S3", "é", None])
        rows.append((i, text, rng.choice(["en", "en", "de", None]), source, "clash", 1))
    return rows


def test_equals_plain_loops(spark, monkeypatch):
    rows = sample_rows(400)
    rows += [(900, None, "en", "silent", None, None), (901, "rare words only", "fr", "a", None, None), (901, "", "fr", "b", None, None)]
    rows += [(902, "gob " * 5000, "en", "s1", None, None)] * 2
    for block in (source_audit.BLOCK_COLUMNS, 7):  # the matrix in one piece, and in many
        monkeypatch.setattr(source_audit, "BLOCK_COLUMNS", block)
        got = {tuple(r) for r in source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(5), 20, 9).collect()}
        assert got == brute(rows, 20, 9)


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "Ab,c dé " * 50
    monkeypatch.setattr(source_audit, "PART_BYTES", 7)
    assert [t.decode() for part in text_terms(text) for t in part] == terms_of(text)


def test_counts_do_not_depend_on_the_memory_of_a_task(spark, monkeypatch):
    docs = spark.createDataFrame(sample_rows(60), COLUMNS)
    whole = source_divergence(docs, 5).orderBy("lang", "source", "part", "rank").collect()
    monkeypatch.setattr(source_audit, "REMEMBERED", 10)
    assert source_divergence(docs, 5).orderBy("lang", "source", "part", "rank").collect() == whole


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS).withColumn("rank", F.lit(0))).collect() == []
