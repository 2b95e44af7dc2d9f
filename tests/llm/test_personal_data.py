"""Pattern spans against plain regular expressions, and what the span field adds. All data is made up."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replyscope.llm import personal_data as module
from replyscope.llm.personal_data import (
    Candidates,
    document_personal_data,
    find_personal_data,
    learn_spans,
    luhn,
    made_up_sentence,
    pattern_spans,
    personal_data,
)


@pytest.fixture(scope="module")
def model():
    return learn_spans()


def plain_spans(text):
    digits = lambda t: re.sub("[^0-9]", "", t)
    found = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])):
            found.append((m.start(), "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(digits(m[0])) <= 15:
            found.append((m.start(), "phone", m.end()))
    return sorted(found, key=lambda s: (s[0], ["email", "ip", "card", "phone"].index(s[1])))


@settings(max_examples=500, deadline=None)
@given(text=st.text(alphabet="a@.@-+ 0127(é%", max_size=60))
def test_patterns_equal_plain_expressions(text):
    assert pattern_spans(text) == plain_spans(text)


def test_patterns_in_made_up_sentences():
    rng = random.Random(3)
    for _ in range(300):
        text, _ = made_up_sentence(rng)
        assert pattern_spans(text) == plain_spans(text)


def test_field_finds_spans_of_new_sentences(model):
    rng, right, found, wanted = random.Random(99), 0, 0, 0
    for _ in range(200):
        text, spans = made_up_sentence(rng)
        got = set(model.best(Candidates(text, 0, len(text))))
        right, found, wanted = right + len(got & spans), found + len(got), wanted + len(spans)
    assert right >= 0.93 * found and right >= 0.93 * wanted


def test_field_adds_what_patterns_miss_and_leaves_clean_text_alone(model):
    text = "Call +1 (269) 555-3296 4524132264652876 now, password=cd5c291ad0fad3e545 or jo.doe [at] mail [dot] com."
    base, spans = find_personal_data(text, model)
    assert base == []
    assert [(kind, text[start:end]) for start, kind, end in spans] == [
        ("phone", "+1 (269) 555-3296"), ("card", "4524132264652876"),
        ("secret", "cd5c291ad0fad3e545"), ("email", "jo.doe [at] mail [dot] com"),
    ]
    clean = "Version 2.0 of 2021-03-11 cost 1,200.00 at 10:30 (page 7), see rule 14 and @someone."
    assert find_personal_data(clean, model) == ([], [])


@pytest.mark.parametrize("lot", [1, 5, 64])
def test_lots_do_not_change_the_choice_of_spans(model, monkeypatch, lot):
    monkeypatch.setattr(module, "LOT_TOKENS", lot)
    rng = random.Random(lot)
    for _ in range(40):
        text = "".join(made_up_sentence(rng)[0] for _ in range(6)) + " ".join(str(rng.randrange(10**6)) for _ in range(60))
        assert list(model.entities(text, 0, len(text))) == model.best(Candidates(text, 0, len(text)))


def test_memory_does_not_grow_with_a_text_full_of_numbers(model):
    peaks = []
    for n in (4_000, 16_000):
        text = " ".join(str(i) for i in range(n))
        tracemalloc.start()
        for _ in model.entities(text, 0, len(text)):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]


def test_table_with_odd_rows(spark, documents, model):
    long = "é " * 40_000 + "a@b.example " + "7" * 60_000 + "." * 1000
    rows = [(1, None), (2, ""), (3, "x@y.zz"), (3, "x@y.zz"), (None, "10.0.0.1"), (4, long)]
    got = {(r.doc_id, tuple(map(tuple, r.base))) for r in personal_data(documents(rows), model).collect()}
    assert got == {
        (1, ()), (2, ()), (3, ((0, "email", 6),)), (None, ((0, "ip", 8),)), (4, ((80_000, "email", 80_011),)),
    }
    assert personal_data(documents([]), model).count() == 0


def test_stored_documents_are_counted_by_kind(spark, documents, tmp_path):
    text = "x@y.zz 10.0.0.1 z@y.zz +1 555 010 0199"
    documents([(1, text), (2, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    spans = "email:0:6,ip:7:15,email:16:22,phone:23:38"
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (2, 1, 0, 1)
    assert (rows[1].base_sha256, rows[1].spans) == (hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert (rows[2].n_email, rows[2].base_sha256, rows[2].spans) == (0, hashlib.sha256(b"").hexdigest(), "")
