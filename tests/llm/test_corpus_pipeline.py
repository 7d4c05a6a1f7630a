"""Steps of the corpus pipeline on tables whose ids do not tell rows apart."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_each_class


def test_one_row_of_each_class_with_repeated_and_missing_ids(spark, docs_of):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    docs = docs_of([(4, a), (1, a + " end"), (1, b), (None, b), (None, c), (None, c + " end"), (2, d), (3, None), (3, "")])
    kept = keep_one_of_each_class(spark, docs, "")
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(rows) == 6
    assert {(1, a + " end"), (1, b), (2, d), (3, None), (3, "")} < set(rows)
    assert sum(i is None and t.startswith("c0 ") for i, t in rows) == 1
