-- Monthly use of each adjustment chemical: uses, total percentage, distinct lots touched.
WITH chem AS (
    SELECT * FROM (
        SELECT inspection_date, product_code, lot, chemical_1 AS chemical_name, quantity_1_pct AS quantity_pct FROM qc_inspections
        UNION ALL SELECT inspection_date, product_code, lot, chemical_2, quantity_2_pct FROM qc_inspections
        UNION ALL SELECT inspection_date, product_code, lot, chemical_3, quantity_3_pct FROM qc_inspections
        UNION ALL SELECT inspection_date, product_code, lot, chemical_4, quantity_4_pct FROM qc_inspections
    ) AS slots
    WHERE chemical_name IS NOT NULL AND chemical_name <> ''
)
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month, chemical_name,
       count(*) AS uses, sum(quantity_pct) AS total_quantity_pct,
       count(DISTINCT CASE WHEN product_code IS NOT NULL AND lot IS NOT NULL THEN (product_code, lot) END) AS lots
FROM chem
GROUP BY 1, chemical_name
