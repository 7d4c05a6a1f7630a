-- One row per tested criterion T1..T9 of each inspection row; untested (NULL) results give no row.
SELECT inspection_date, product_name, product_type, brand, product_subtype, product_series,
       product_grade, product_line, product_code, lot, base, note, criteria_name, test_result
FROM (
    SELECT *, 'T1 ความละเอียด' AS criteria_name, t1_clarity AS test_result FROM qc_inspections
    UNION ALL SELECT *, 'T2 เฉดสี', t2_color FROM qc_inspections
    UNION ALL SELECT *, 'T3 ความหนืด', t3_viscosity FROM qc_inspections
    UNION ALL SELECT *, 'T4 ความหนาแน่น', t4_density FROM qc_inspections
    UNION ALL SELECT *, 'T5 กำลังซ่อนแสง', t5_hide_power FROM qc_inspections
    UNION ALL SELECT *, 'T6 กรด-ด่าง', t6_ph FROM qc_inspections
    UNION ALL SELECT *, 'T7 ความเงา', t7_gloss FROM qc_inspections
    UNION ALL SELECT *, 'T8 ความติดแน่น', t8_adhesion FROM qc_inspections
    UNION ALL SELECT *, 'T9 คุณสมบัติการใช้งาน', t9_performance FROM qc_inspections
) AS tests
WHERE test_result IS NOT NULL
