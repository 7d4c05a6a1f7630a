-- Monthly fail/pass/tested counts per criterion over every inspection round.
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
)
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month, criteria_name,
       count(CASE WHEN NOT test_result THEN 1 END) AS fail_count,
       count(CASE WHEN test_result THEN 1 END) AS pass_count,
       count(*) AS total_tested
FROM tests
GROUP BY 1, criteria_name
