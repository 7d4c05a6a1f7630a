-- Row-level inspections with a fail flag and a flag on each lot's latest round.
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month, inspection_date, case_id,
       product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
       product_code, lot, qc_number, status,
       CAST(CASE WHEN status = 'ไม่ผ่าน' THEN 1 ELSE 0 END AS INTEGER) AS is_failed,
       CAST(CASE WHEN row_number() OVER (PARTITION BY product_code, lot
                                         ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST) = 1
                 THEN 1 ELSE 0 END AS INTEGER) AS is_latest,
       note
FROM qc_inspections
