-- Monthly linked complaint rows and distinct complaint cases by risk flag.
WITH linked AS (
    SELECT a.case_id AS qa_case_id, a.complaint_date,
           CASE WHEN b.product_code IS NULL THEN 'No QC Data'
                WHEN b.status = 'ไม่ผ่าน' THEN '🔴 High Risk'
                WHEN b.status = 'ผ่าน' THEN '🟡 Investigate'
                ELSE 'Unknown' END AS risk_flag
    FROM qa_complaints AS a
    LEFT JOIN qc_inspections AS b ON a.product_code = b.product_code AND a.lot = b.lot
    WHERE a.product_code IS NOT NULL AND a.lot IS NOT NULL
)
SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS complaint_month, risk_flag,
       count(*) AS linked_rows, count(DISTINCT qa_case_id) AS complaints
FROM linked
GROUP BY 1, risk_flag
