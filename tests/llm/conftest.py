"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a small documents table from ``(doc_id, text)`` pairs."""

    def build(rows, lang="en"):
        full = [(i, text, lang, "src", None if text is None else len(text)) for i, text in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)

    return build
