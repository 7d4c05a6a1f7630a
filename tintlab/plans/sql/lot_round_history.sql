-- Per product lot: rows, distinct rounds, first/last inspection, first passing round, ever failed.
SELECT product_code, lot, count(*) AS rows, count(DISTINCT qc_number) AS distinct_rounds,
       min(inspection_date) AS first_date, max(inspection_date) AS last_date,
       min(CASE WHEN status = 'ผ่าน' THEN qc_number END) AS first_pass_round,
       coalesce(bool_or(status = 'ไม่ผ่าน'), false) AS ever_failed
FROM qc_inspections
WHERE product_code IS NOT NULL AND lot IS NOT NULL
GROUP BY product_code, lot
