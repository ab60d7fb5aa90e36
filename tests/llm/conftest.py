"""Small made-up documents; the session comes from the folder above."""

from __future__ import annotations

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, item_id string, shard int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table with a few columns more, whose names the operators use inside."""
    def make(texts: dict, lang="en", source="web"):
        rows = [(i, t, lang, source, len(t or ""), "x", 1) for i, t in texts.items()]
        return spark.createDataFrame(rows, DOCS)

    return make
