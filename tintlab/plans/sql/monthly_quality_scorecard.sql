-- One row per month: inspections, first rounds, first rounds passed, failures, complaints.
WITH qc AS (
    SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS month, count(*) AS inspections,
           count(CASE WHEN qc_number = 1 THEN 1 END) AS first_rounds,
           count(CASE WHEN qc_number = 1 AND status = 'ผ่าน' THEN 1 END) AS first_passed,
           count(CASE WHEN status = 'ไม่ผ่าน' THEN 1 END) AS failed
    FROM qc_inspections WHERE inspection_date IS NOT NULL GROUP BY 1
),
qa AS (
    SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS month, count(*) AS complaints
    FROM qa_complaints WHERE complaint_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(qc.month, qa.month) AS month,
       coalesce(qc.inspections, 0) AS inspections, coalesce(qc.first_rounds, 0) AS first_rounds,
       coalesce(qc.first_passed, 0) AS first_passed, coalesce(qc.failed, 0) AS failed,
       coalesce(qa.complaints, 0) AS complaints
FROM qc FULL OUTER JOIN qa ON qc.month = qa.month
