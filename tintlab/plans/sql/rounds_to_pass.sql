-- Lots per month of first inspection by the round at which they first passed (NULL: never passed).
WITH lots AS (
    SELECT product_code, lot,
           min(inspection_date) AS first_date,
           min(CASE WHEN status = 'ผ่าน' THEN qc_number END) AS first_pass_round,
           coalesce(bool_or(status = 'ไม่ผ่าน'), false) AS ever_failed
    FROM qc_inspections
    WHERE product_code IS NOT NULL AND lot IS NOT NULL
    GROUP BY product_code, lot
)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS first_month, first_pass_round,
       count(*) AS lots, count(CASE WHEN ever_failed THEN 1 END) AS lots_with_failures
FROM lots
GROUP BY 1, first_pass_round
