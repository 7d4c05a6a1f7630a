"""Small documents frames for the text operators; every test builds its own rows."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs_of(spark):
    """A documents frame from a list of texts (ids count up) or of (doc_id, text) pairs."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    return make
