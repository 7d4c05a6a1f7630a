-- Every failed inspection with the complaints about its product in the 30 days before and after.
SELECT qc_unique_id, product_code, lot, qc_number, inspection_date,
       (SELECT count(*) FROM qa_complaints a WHERE a.product_code = q.product_code
        AND a.complaint_date BETWEEN q.inspection_date - 30 AND q.inspection_date - 1) AS complaints_before,
       (SELECT count(*) FROM qa_complaints a WHERE a.product_code = q.product_code
        AND a.complaint_date BETWEEN q.inspection_date AND q.inspection_date + 29) AS complaints_after,
       (SELECT count(*) FROM qa_complaints a WHERE a.product_code = q.product_code AND a.lot = q.lot
        AND a.complaint_date BETWEEN q.inspection_date AND q.inspection_date + 29) AS same_lot_after
FROM qc_inspections q
WHERE status = 'ไม่ผ่าน' AND product_code IS NOT NULL AND inspection_date IS NOT NULL
