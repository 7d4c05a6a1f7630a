-- Pass/fail counts of T1..T9 at each lot's latest round, per month and product.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_code, lot
                                     ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST) AS rn
        FROM qc_inspections
    ) AS ranked
    WHERE rn = 1
)
SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month,
       product_name, product_type, brand, product_subtype, product_series, product_grade, product_line, product_code,
       count(CASE WHEN t1_clarity THEN 1 END) AS t1_pass, count(CASE WHEN NOT t1_clarity THEN 1 END) AS t1_fail,
       count(CASE WHEN t2_color THEN 1 END) AS t2_pass, count(CASE WHEN NOT t2_color THEN 1 END) AS t2_fail,
       count(CASE WHEN t3_viscosity THEN 1 END) AS t3_pass, count(CASE WHEN NOT t3_viscosity THEN 1 END) AS t3_fail,
       count(CASE WHEN t4_density THEN 1 END) AS t4_pass, count(CASE WHEN NOT t4_density THEN 1 END) AS t4_fail,
       count(CASE WHEN t5_hide_power THEN 1 END) AS t5_pass, count(CASE WHEN NOT t5_hide_power THEN 1 END) AS t5_fail,
       count(CASE WHEN t6_ph THEN 1 END) AS t6_pass, count(CASE WHEN NOT t6_ph THEN 1 END) AS t6_fail,
       count(CASE WHEN t7_gloss THEN 1 END) AS t7_pass, count(CASE WHEN NOT t7_gloss THEN 1 END) AS t7_fail,
       count(CASE WHEN t8_adhesion THEN 1 END) AS t8_pass, count(CASE WHEN NOT t8_adhesion THEN 1 END) AS t8_fail,
       count(CASE WHEN t9_performance THEN 1 END) AS t9_pass, count(CASE WHEN NOT t9_performance THEN 1 END) AS t9_fail,
       count(*) AS total_products
FROM latest
GROUP BY 1, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line, product_code
