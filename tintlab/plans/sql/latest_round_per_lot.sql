-- The latest row of each (product_code, lot): highest round (NULL lowest), then latest upload.
SELECT qc_unique_id, case_id, inspection_date, month, product_name, product_type, brand, product_subtype,
       product_series, product_grade, product_line, base, product_code, lot, qc_number, status,
       t1_clarity, t2_color, t3_viscosity, t4_density, t5_hide_power, t6_ph, t7_gloss, t8_adhesion,
       t9_performance, t10_request_sample, d1_clarity, d2_1_color_upper, d2_2_color_lower,
       d2_3_color_upper_approved, d2_4_color_lower_approved, d3_viscosity, d4_density, d5_hide_power,
       d6_ph, d7_1_gloss_upper, d7_2_gloss_lower, d8_adhesion, d9_performance, chemical_1, quantity_1_pct,
       chemical_2, quantity_2_pct, chemical_3, quantity_3_pct, chemical_4, quantity_4_pct, time_used, note,
       remarks, upload_timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code, lot
                                 ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST) AS rn
    FROM qc_inspections
) AS ranked
WHERE rn = 1
