-- Codes used by stored inspections or complaints that the master lacks, with row counts per table.
WITH qc AS (SELECT product_code, count(*) AS n FROM qc_inspections WHERE product_code IS NOT NULL GROUP BY product_code),
     qa AS (SELECT product_code, count(*) AS n FROM qa_complaints WHERE product_code IS NOT NULL GROUP BY product_code),
     codes AS (SELECT product_code FROM qc UNION SELECT product_code FROM qa)
SELECT c.product_code, coalesce(qc.n, 0) AS qc_rows, coalesce(qa.n, 0) AS qa_rows
FROM codes AS c
LEFT JOIN qc ON qc.product_code = c.product_code
LEFT JOIN qa ON qa.product_code = c.product_code
WHERE c.product_code NOT IN (SELECT product_code FROM product_ref WHERE product_code IS NOT NULL)
