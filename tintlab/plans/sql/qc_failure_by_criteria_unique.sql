-- Per criterion, lots counted once (failed if any round failed), by the month of the lot's first inspection.
WITH tests AS (
    SELECT * FROM (
        SELECT *, 'T1 ความละเอียด' AS criteria_name, t1_clarity AS test_result FROM qc_inspections
        UNION ALL SELECT *, 'T2 เฉดสี', t2_color FROM qc_inspections
        UNION ALL SELECT *, 'T3 ความหนืด', t3_viscosity FROM qc_inspections
        UNION ALL SELECT *, 'T4 ความหนาแน่น', t4_density FROM qc_inspections
        UNION ALL SELECT *, 'T5 กำลังซ่อนแสง', t5_hide_power FROM qc_inspections
        UNION ALL SELECT *, 'T6 กรด-ด่าง', t6_ph FROM qc_inspections
        UNION ALL SELECT *, 'T7 ความเงา', t7_gloss FROM qc_inspections
        UNION ALL SELECT *, 'T8 ความติดแน่น', t8_adhesion FROM qc_inspections
        UNION ALL SELECT *, 'T9 คุณสมบัติการใช้งาน', t9_performance FROM qc_inspections
    ) AS t
    WHERE test_result IS NOT NULL
),
per_lot AS (
    SELECT product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
           product_code, lot, base, criteria_name,
           CAST(date_trunc('month', min(inspection_date)) AS DATE) AS inspection_month,
           max(CASE WHEN NOT test_result THEN 1 ELSE 0 END) AS ever_failed,
           max(note) AS note
    FROM tests
    GROUP BY product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
             product_code, lot, base, criteria_name
)
SELECT inspection_month, product_name, product_type, brand, product_subtype, product_series, product_grade,
       product_line, product_code, base, criteria_name,
       count(CASE WHEN ever_failed = 1 THEN 1 END) AS fail_count,
       count(CASE WHEN ever_failed = 0 THEN 1 END) AS pass_count,
       count(*) AS total_lots,
       max(note) AS note
FROM per_lot
GROUP BY inspection_month, product_name, product_type, brand, product_subtype, product_series, product_grade,
         product_line, product_code, base, criteria_name
