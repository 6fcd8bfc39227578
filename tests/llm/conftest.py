"""Helpers for the corpus-preparation tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs_of(spark):
    """Builds a documents table from (doc_id, text) pairs, with a column whose name clashes with an internal one."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "src0", len(t or ""), 1) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, fp int")

    return build
