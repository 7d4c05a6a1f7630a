-- Rounds that failed right after another failed round of the same lot.
WITH failed AS (
    SELECT DISTINCT product_code, lot, qc_number FROM qc_inspections
    WHERE status = 'ไม่ผ่าน' AND product_code IS NOT NULL AND lot IS NOT NULL AND qc_number IS NOT NULL
)
SELECT f.* FROM failed f JOIN failed e ON e.product_code = f.product_code AND e.lot = f.lot AND e.qc_number = f.qc_number - 1
