-- One row per lot: first inspection, fail counts of T1..T10, rounds and final status.
SELECT CAST(date_trunc('month', min(inspection_date)) AS DATE) AS inspection_month,
       min(inspection_date) AS first_inspection_date,
       product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
       product_code, lot, base,
       count(CASE WHEN NOT t1_clarity THEN 1 END) AS t1_fail,
       count(CASE WHEN NOT t2_color THEN 1 END) AS t2_fail,
       count(CASE WHEN NOT t3_viscosity THEN 1 END) AS t3_fail,
       count(CASE WHEN NOT t4_density THEN 1 END) AS t4_fail,
       count(CASE WHEN NOT t5_hide_power THEN 1 END) AS t5_fail,
       count(CASE WHEN NOT t6_ph THEN 1 END) AS t6_fail,
       count(CASE WHEN NOT t7_gloss THEN 1 END) AS t7_fail,
       count(CASE WHEN NOT t8_adhesion THEN 1 END) AS t8_fail,
       count(CASE WHEN NOT t9_performance THEN 1 END) AS t9_fail,
       count(CASE WHEN NOT t10_request_sample THEN 1 END) AS t10_fail,
       max(qc_number) AS max_qc_rounds,
       (array_agg(status ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST))[1] AS final_status
FROM qc_inspections
GROUP BY product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
         product_code, lot, base
