"""Piecewise encoding against the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from replyscope.llm.tokens import PieceEncoder, decode_ids, encode_texts, token_digests, vocabulary_path

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's they'RE we'll 12,345.67 a--b !!??",
    "ΣΑΣ ΌΣΟΣ İstanbul ǅ ﬁ ½ ﷺ",
    "Café café nbsp em\u0085next\x1cunit​zero",
    "line sep　wide\x0bvt\x0cff\x00nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "日本語のテキスト مرحبا 🙂👨‍👩‍👧 🙂",
    "x" * 30_000,
    "qzxj" * 5_000,
    " ́combining after blank",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def codec():
    return PieceEncoder(vocabulary_path())


def encoded(codec, text):
    return np.frombuffer(codec.encode(text and text.encode()), np.int32).tolist()


def test_odd_texts_equal_the_library(codec, library):
    for text in ODD_TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert encoded(codec, text) == ids, text and text[:40]
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80))
def test_any_text_equals_the_library(codec, library, text):
    assert encoded(codec, text) == library.encode(text, add_special_tokens=False).ids


def test_every_latin_letter_equals_the_library(codec, library):
    letters = [chr(c) for c in range(0x21, 0x180)]
    for text in [*letters, *(f"a{c}1{c}" for c in letters), "".join(letters)]:
        assert encoded(codec, text) == library.encode(text, add_special_tokens=False).ids, text


def test_random_letter_runs_are_cut_only_where_no_token_reaches(codec, library):
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("aeiouqzxjkvbßé'") for _ in range(rng.randint(1, 60)))
        assert encoded(codec, text) == library.encode(text, add_special_tokens=False).ids


def test_digests_over_a_table(spark, documents, library):
    rows = [*enumerate(ODD_TEXTS), (3, ODD_TEXTS[3]), (None, "no id")]
    got = sorted(tuple(r) for r in token_digests(documents(rows)).collect() if r.doc_id is not None)
    expected = []
    for i, text in rows[:-1]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    assert got == sorted(expected)
    assert decode_ids(encode_texts(documents([]))).count() == 0
