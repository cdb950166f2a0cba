"""Small document tables with the odd rows that real ones have."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size_note string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, white space only, repeated rows and texts, a very long text, null ids and sources."""
    plain = "The cat sat on the mat while the dog slept by the warm fire"
    rows = [
        (1, plain, "en", "a", "x"),
        (2, plain + " today", "en", "a", None),
        (2, plain + " today", "en", "a", None),
        (3, None, None, None, "x"),
        (4, "", "en", "b", "x"),
        (5, " \t\n ", "fr", "b", "x"),
        (6, "Où est la bibliothèque près de la forêt", "fr", "b", "x"),
        (7, plain, "en", "c", "x"),
        (None, "!!! ***", "en", "c", "x"),
        (8, "word " * 20_000, "en", "a", "x"),
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
