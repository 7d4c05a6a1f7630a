-- Final state of the streaming first-pass yield: first rounds and passed first rounds per inspection month.
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month,
       count(*) AS first_rounds,
       count(CASE WHEN status = 'ผ่าน' THEN 1 END) AS passed,
       CAST(count(CASE WHEN status = 'ผ่าน' THEN 1 END) AS DOUBLE) / count(*) AS first_pass_yield
FROM qc_inspections
WHERE qc_number = 1
GROUP BY 1
