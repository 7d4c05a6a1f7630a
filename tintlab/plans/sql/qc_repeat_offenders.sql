-- Products with failed inspections: lots, failures, failing lots, most rounds and fail rate.
SELECT product_code, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
       count(DISTINCT lot) AS total_lots,
       count(CASE WHEN status = 'ไม่ผ่าน' THEN 1 END) AS total_fail_inspections,
       count(DISTINCT CASE WHEN status = 'ไม่ผ่าน' THEN lot END) AS lots_with_failures,
       max(qc_number) AS max_qc_rounds_ever,
       round(CAST(count(CASE WHEN status = 'ไม่ผ่าน' THEN 1 END) AS DOUBLE) / CAST(count(*) AS DOUBLE), 3) AS overall_fail_rate
FROM qc_inspections
GROUP BY product_code, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line
HAVING count(CASE WHEN status = 'ไม่ผ่าน' THEN 1 END) > 0
