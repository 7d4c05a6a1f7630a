-- Row count of each warehouse table.
SELECT 'qa_complaints' AS table_name, count(*) AS row_count FROM qa_complaints
UNION ALL SELECT 'qc_inspections', count(*) FROM qc_inspections
UNION ALL SELECT 'product_ref', count(*) FROM product_ref
