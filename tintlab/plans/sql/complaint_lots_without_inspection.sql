-- Complaint rows naming a product lot that no inspection row has.
SELECT unique_id, case_id, complaint_date, product_code, lot
FROM qa_complaints AS a
WHERE product_code IS NOT NULL AND lot IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM qc_inspections AS q WHERE q.product_code = a.product_code AND q.lot = a.lot)
