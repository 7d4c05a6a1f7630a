-- Share of first-round inspections that passed, per inspection month and brand.
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month, brand,
       count(*) AS first_rounds,
       CAST(sum(CASE WHEN status = 'ผ่าน' THEN 1 ELSE 0 END) AS BIGINT) AS passed,
       CAST(sum(CASE WHEN status = 'ผ่าน' THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS first_pass_yield
FROM qc_inspections
WHERE qc_number = 1
GROUP BY 1, brand
