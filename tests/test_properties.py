"""Generated inputs: cell cleaning against a plain Python model of the rules, and load-mode laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tintlab.functions import cleaning as C
from tintlab.operators import loading
from tintlab.schemas import QC_SCHEMA

PIECES = st.sampled_from(
    ["", " ", "\t", "\xa0", "　", " ", "\x1c", "\x85", "a", "ผ่าน", "ไม่ผ่าน", "NA", "nan", "None", "N/A", "-", "0", "1.5", "​"]
)
CELLS = st.one_of(st.none(), st.lists(PIECES, max_size=4).map("".join))


def model(cell: str | None) -> str | None:
    if cell is None or cell in C.READER_NULL_TOKENS:
        return None
    t = cell.strip()
    return None if t in C.TRIMMED_NULL_TOKENS else t


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CELLS, min_size=1, max_size=40))
def test_form_cell_matches_the_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(C.form_cell("c")).collect()]
    assert got == [model(c) for c in cells]


KEYS = st.lists(st.sampled_from(["a", "b", "c", "d"]), max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(KEYS, KEYS)
def test_upsert_and_insert_only_laws(spark, stored_keys, batch_keys):
    def frame(keys, status):
        rows = [tuple({"qc_unique_id": k, "case_id": "c", "status": status}.get(f.name) for f in QC_SCHEMA.fields) for k in keys]
        return spark.createDataFrame(rows, QC_SCHEMA)

    stored, batch = frame(stored_keys, "old"), frame(batch_keys, "new")
    up = sorted((r.qc_unique_id, r.status) for r in loading.upsert_snapshot(stored, batch, "qc_unique_id").collect())
    want = sorted([(k, "old") for k in stored_keys if k not in batch_keys] + [(k, "new") for k in batch_keys])
    assert up == want
    ins = sorted((r.qc_unique_id, r.status) for r in loading.insert_only_snapshot(stored, batch, "qc_unique_id").collect())
    assert ins == sorted([(k, "old") for k in stored_keys] + [(k, "new") for k in batch_keys if k not in stored_keys])
    c = loading.upsert_counts(batch, stored, "qc_unique_id").first()
    assert (c.updated, c.inserted) == (sum(k in stored_keys for k in batch_keys), sum(k not in stored_keys for k in batch_keys))
