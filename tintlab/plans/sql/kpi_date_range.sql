-- First-pass yield per brand over the inspection months 2024-01 .. 2024-06 inclusive.
SELECT brand,
       count(*) AS first_rounds,
       CAST(sum(CASE WHEN status = 'ผ่าน' THEN 1 ELSE 0 END) AS BIGINT) AS passed,
       CAST(sum(CASE WHEN status = 'ผ่าน' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS first_pass_yield
FROM qc_inspections
WHERE qc_number = 1
  AND CAST(date_trunc('month', inspection_date) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-01'
GROUP BY brand
