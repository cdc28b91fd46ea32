"""Small tables for the text operators. All texts are invented for the tests."""

from __future__ import annotations

import pytest
from made_up_prose import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first_id: int = 1):
        rows = [(first_id + i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, no letters, a very long text, repeated rows, and columns whose names may clash."""
    texts = [None, "", " \n\t ", "12345 67 89", prose(1), prose(1), prose(2, lang="de"), "word", prose(3, 60_000),
             "\x00 control \x1c and wide　spaces \U0001f600 é İstanbul ΣΑΣ"]
    rows = [(i, t, None if i % 3 == 0 else "de" if i == 6 else "en", None if i % 4 == 0 else f"s{i % 2}", None)
            for i, t in enumerate(texts)]
    names = ("score", "size", "copy", "kept", "found", "part", "line", "text_")
    from pyspark.sql import functions as F
    return spark.createDataFrame(rows + rows[4:5], SCHEMA).withColumns({c: F.lit("x") for c in names})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
