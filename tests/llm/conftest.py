"""A helper to build small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts (ids from 0) or from (doc_id, text) pairs."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        rows = [(i, t, "en", "web", len(t or "")) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return make
