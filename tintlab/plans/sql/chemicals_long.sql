-- One row per used chemical slot (name present and not empty) of each inspection row.
SELECT inspection_date, product_name, product_type, brand, product_subtype, product_series,
       product_grade, product_line, product_code, lot, base, remarks, note, chemical_name, quantity_pct
FROM (
    SELECT *, chemical_1 AS chemical_name, quantity_1_pct AS quantity_pct FROM qc_inspections
    UNION ALL SELECT *, chemical_2, quantity_2_pct FROM qc_inspections
    UNION ALL SELECT *, chemical_3, quantity_3_pct FROM qc_inspections
    UNION ALL SELECT *, chemical_4, quantity_4_pct FROM qc_inspections
) AS slots
WHERE chemical_name IS NOT NULL AND chemical_name <> ''
