-- Colours are rounded on their decimal text, halves away from zero.
-- Total chemical adjustment per lot and chemical over all rounds, with first-round colour maxima.
WITH chem AS (
    SELECT * FROM (
        SELECT *, chemical_1 AS chemical_name, quantity_1_pct AS quantity_pct FROM qc_inspections
        UNION ALL SELECT *, chemical_2, quantity_2_pct FROM qc_inspections
        UNION ALL SELECT *, chemical_3, quantity_3_pct FROM qc_inspections
        UNION ALL SELECT *, chemical_4, quantity_4_pct FROM qc_inspections
    ) AS slots
    WHERE chemical_name IS NOT NULL AND chemical_name <> ''
),
colour AS (
    SELECT product_code, lot,
           CAST(round(CAST(CAST(d2_1_color_upper AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS color_upper_qc1,
           CAST(round(CAST(CAST(d2_2_color_lower AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS color_lower_qc1
    FROM qc_inspections
    WHERE qc_number = 1 AND d2_1_color_upper IS NOT NULL
)
SELECT CAST(date_trunc('month', min(c.inspection_date)) AS DATE) AS inspection_month,
       c.product_name, c.product_type, c.brand, c.product_subtype, c.product_series, c.product_grade,
       c.product_line, c.product_code, c.lot, c.base,
       max(k.color_upper_qc1) AS color_upper_qc1,
       max(k.color_lower_qc1) AS color_lower_qc1,
       c.chemical_name,
       sum(c.quantity_pct) AS total_quantity_pct,
       max(c.remarks) AS remarks,
       max(c.note) AS note
FROM chem AS c
LEFT JOIN colour AS k ON c.product_code = k.product_code AND c.lot = k.lot
GROUP BY c.product_name, c.product_type, c.brand, c.product_subtype, c.product_series, c.product_grade,
         c.product_line, c.product_code, c.lot, c.base, c.chemical_name
