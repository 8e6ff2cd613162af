import re

import pytest


@pytest.fixture
def documents(spark):
    """Rows (doc_id, text) as a table with the columns of documents and some that clash with results."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", source, len(text or ""), "kept", 1.5) for i, text, source in (r if len(r) == 3 else (*r, "a") for r in rows)],
            "doc_id long, text string, lang string, source string, n_chars long, size string, score double",
        )

    return make


@pytest.fixture
def words():
    """Words of a text in lower case (A to Z only)."""
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
