-- Failed inspections joined to the complaints of the same product lot.
SELECT CAST(date_trunc('month', q.inspection_date) AS DATE) AS inspection_month, a.country, a.region,
       q.product_name, q.product_type, q.brand, q.product_subtype, q.product_series, q.product_grade,
       q.product_line, q.product_code, q.lot, q.status AS qc_status, q.qc_number, q.note,
       a.problem AS qa_problem, a.problem_type AS qa_problem_type
FROM qc_inspections AS q
JOIN qa_complaints AS a ON q.product_code = a.product_code AND q.lot = a.lot
WHERE q.status = 'ไม่ผ่าน'
