-- Inspection figures with subtotals for every combination of month and four product attributes.
WITH rows AS (
    SELECT *, CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month,
           CASE WHEN product_code IS NOT NULL AND lot IS NOT NULL THEN (product_code, lot) END AS one_lot
    FROM qc_inspections
)
SELECT concat_ws(',', CASE WHEN grouping(inspection_month) = 0 THEN 'inspection_month' END, CASE WHEN grouping(product_type) = 0 THEN 'product_type' END,
                 CASE WHEN grouping(brand) = 0 THEN 'brand' END, CASE WHEN grouping(product_series) = 0 THEN 'product_series' END,
                 CASE WHEN grouping(product_grade) = 0 THEN 'product_grade' END) AS grouped_by,
       inspection_month, product_type, brand, product_series, product_grade,
       count(*) AS inspections,
       count(*) FILTER (WHERE status = 'ไม่ผ่าน') AS failed,
       count(*) FILTER (WHERE qc_number = 1) AS first_rounds,
       count(*) FILTER (WHERE qc_number = 1 AND status = 'ผ่าน') / nullif(count(*) FILTER (WHERE qc_number = 1), 0) AS first_pass_yield,
       count(DISTINCT one_lot) AS lots,
       count(DISTINCT one_lot) FILTER (WHERE status = 'ไม่ผ่าน') AS failed_lots
FROM rows GROUP BY CUBE (inspection_month, product_type, brand, product_series, product_grade)
