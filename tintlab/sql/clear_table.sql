-- Rows each cleared table held before it was emptied.
SELECT 'qa_complaints' AS table_name, count(*) AS rows_removed FROM qa_complaints
UNION ALL SELECT 'qc_inspections', count(*) FROM qc_inspections
