-- Complaint counts per month, place, shop type, product attributes and problem.
SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS complaint_month,
       country, region, province, shop_type, product_type, brand, product_line, product_series,
       product_subtype, product_grade, problem_type, problem,
       coalesce(
           nullif(regexp_replace(problem_type, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), ''),
           nullif(regexp_replace(problem, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), ''),
           'ไม่ระบุ') AS problem_group,
       count(*) AS complaint_count
FROM qa_complaints
GROUP BY 1, country, region, province, shop_type, product_type, brand, product_line, product_series,
         product_subtype, product_grade, problem_type, problem
