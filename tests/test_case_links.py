"""Links between the cases of a lot."""

from __future__ import annotations

from tintlab.operators.components import case_links


def test_cases_of_a_busy_lot_are_linked_in_a_star(spark):
    rows = [(f"C{i}", "P", "1") for i in range(5)] + [("C9", "P", "2"), ("C9", None, "1")]
    cases = spark.createDataFrame(rows, "case_id string, product_code string, lot string")
    inspected = cases.filter("lot = '1'")
    links = {tuple(r) for r in case_links(cases, inspected).select("a", "b").collect()}
    assert links == {(f"qa:C{i}", "qa:C0") for i in range(1, 5)} | {(f"qc:C{i}", "qa:C0") for i in range(5)}
