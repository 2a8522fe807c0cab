"""Rows shared by the tests of the text operators. All texts are made up."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(r[0], r[1], *(r[2:4] if len(r) > 2 else ("en", "a")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build
