"""Streaming alerts across restarts, and the previews of waiting extracts."""

from __future__ import annotations

import pytest

from tintlab import jobs
from tintlab.schemas import QC_SCHEMA, STATUS_FAIL, STATUS_PASS
from tintlab.streaming.alerts import read_alerts, repeat_failures, start_repeat_failure_alerts
from tintlab.streaming.kpis import inspection_stream


def test_each_alert_once_whatever_the_order(spark, tmp_path):
    landed = [
        [("A", "1", 3, STATUS_FAIL), ("A", "1", 1, STATUS_FAIL), ("B", "1", 1, STATUS_FAIL), (None, "1", 1, STATUS_FAIL)],
        [("A", "1", 2, STATUS_FAIL), ("A", "1", 3, STATUS_FAIL), ("B", "1", 2, STATUS_PASS), (None, "1", 2, STATUS_FAIL)],
        [("A", "1", 2, STATUS_FAIL), ("B", "1", 2, STATUS_FAIL), ("A", "2", 2, STATUS_FAIL), ("A", "2", None, STATUS_FAIL)],
    ]
    expected = [[], [("A", "1", 2), ("A", "1", 3)], [("A", "1", 2), ("A", "1", 3), ("B", "1", 2)]]
    for rows, alerts in zip(landed, expected, strict=True):
        new = spark.createDataFrame(rows, "product_code string, lot string, qc_number bigint, status string")
        new.write.mode("append").parquet(f"{tmp_path}/landed")
        for _ in range(2):  # the second start finds nothing new
            source = inspection_stream(spark, f"{tmp_path}/landed")
            start_repeat_failure_alerts(source, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint").awaitTermination()
        assert sorted(map(tuple, read_alerts(spark, f"{tmp_path}/alerts").collect())) == alerts
    assert {"product_code", "lot", "qc_number", "status"} <= set(QC_SCHEMA.names)


def test_alerts_run_no_python_per_lot(spark, tmp_path):
    plan = repeat_failures(inspection_stream(spark, str(tmp_path)))._jdf.queryExecution().analyzed().toString()
    assert "Join" in plan and "Python" not in plan and "PySpark" not in plan


@pytest.mark.parametrize("preview, whole, key", [("qc_preview", "qc_enrich", "qc_unique_id"), ("qa_preview", "qa_enrich", "unique_id"), ("ref_preview", "ref_normalize", "product_code")])
def test_previews_show_the_first_rows(spark, odd_dir, preview, whole, key):
    times = {"upload_timestamp", "updated_at"}
    got, rows = getattr(jobs, preview)(spark, odd_dir), getattr(jobs, whole)(spark, odd_dir)
    shown = [c for c in got.columns if c not in times]
    first = sorted((r[key] or "") for r in rows.select(key).collect())[:10]
    among = {str(tuple(r)) for r in rows.filter(rows[key].isin(first) | rows[key].isNull()).select(shown).collect()}
    found = got.select(shown).collect()
    assert len(found) == 10 and all(str(tuple(r)) in among for r in found)
    if key in shown:
        assert [r[key] or "" for r in found] == first
