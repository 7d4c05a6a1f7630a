-- First-round inspections with pass and fail flags.
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month, inspection_date, case_id,
       product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
       product_code, lot, status,
       CAST(CASE WHEN status = 'ผ่าน' THEN 1 ELSE 0 END AS INTEGER) AS is_passed,
       CAST(CASE WHEN status = 'ไม่ผ่าน' THEN 1 ELSE 0 END AS INTEGER) AS is_failed,
       note
FROM qc_inspections
WHERE qc_number = 1
