-- Rows that break each rule of the stored tables.
WITH qc AS (
    SELECT *, count(*) OVER (PARTITION BY qc_unique_id) AS copies FROM qc_inspections
),
qa AS (
    SELECT *, count(*) OVER (PARTITION BY unique_id) AS copies FROM qa_complaints
),
qc_counts AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (copies > 1) AS repeated_key,
        count(*) FILTER (qc_unique_id IS DISTINCT FROM coalesce(case_id, '') || '_' || coalesce(inspection_date::VARCHAR, '') || '_'
            || coalesce(product_code, '') || '_' || coalesce(lot, '') || '_' || coalesce(qc_number::VARCHAR, 'NA')) AS key_mismatch,
        count(*) FILTER (month <> month(inspection_date)) AS month_mismatch,
        count(*) FILTER (status NOT IN ('ผ่าน', 'ไม่ผ่าน')) AS unknown_status,
        count(*) FILTER (status = 'ผ่าน' AND (NOT t1_clarity OR NOT t2_color OR NOT t3_viscosity OR NOT t4_density OR NOT t5_hide_power OR NOT t6_ph OR NOT t7_gloss OR NOT t8_adhesion OR NOT t9_performance)) AS status_conflict
    FROM qc
),
qa_counts AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (copies > 1) AS repeated_key,
        count(*) FILTER (unique_id IS DISTINCT FROM
            coalesce(case_id, '') || '_' || coalesce(complaint_date::VARCHAR, '') || '_' || coalesce(store_name, '')) AS key_mismatch,
        count(*) FILTER (lot_date > complaint_date) AS lot_after_complaint
    FROM qa
)
SELECT 'qc_inspections' AS table_name, check_name, total_rows, violations
FROM (UNPIVOT qc_counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE violations)
UNION ALL
SELECT 'qa_complaints', check_name, total_rows, violations
FROM (UNPIVOT qa_counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE violations)
