-- Per brand, failed results of each of ten criteria summed over the lot rows.
WITH lots AS (
    SELECT brand,
           count(CASE WHEN NOT t1_clarity THEN 1 END) AS t1_fail,
           count(CASE WHEN NOT t2_color THEN 1 END) AS t2_fail,
           count(CASE WHEN NOT t3_viscosity THEN 1 END) AS t3_fail,
           count(CASE WHEN NOT t4_density THEN 1 END) AS t4_fail,
           count(CASE WHEN NOT t5_hide_power THEN 1 END) AS t5_fail,
           count(CASE WHEN NOT t6_ph THEN 1 END) AS t6_fail,
           count(CASE WHEN NOT t7_gloss THEN 1 END) AS t7_fail,
           count(CASE WHEN NOT t8_adhesion THEN 1 END) AS t8_fail,
           count(CASE WHEN NOT t9_performance THEN 1 END) AS t9_fail,
           count(CASE WHEN NOT t10_request_sample THEN 1 END) AS t10_fail
    FROM qc_inspections
    GROUP BY product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
             product_code, lot, base
)
SELECT brand, count(*) AS lots,
       CAST(sum(t1_fail) AS BIGINT) AS t1_fail, CAST(sum(t2_fail) AS BIGINT) AS t2_fail,
       CAST(sum(t3_fail) AS BIGINT) AS t3_fail, CAST(sum(t4_fail) AS BIGINT) AS t4_fail,
       CAST(sum(t5_fail) AS BIGINT) AS t5_fail, CAST(sum(t6_fail) AS BIGINT) AS t6_fail,
       CAST(sum(t7_fail) AS BIGINT) AS t7_fail, CAST(sum(t8_fail) AS BIGINT) AS t8_fail,
       CAST(sum(t9_fail) AS BIGINT) AS t9_fail, CAST(sum(t10_fail) AS BIGINT) AS t10_fail
FROM lots
GROUP BY brand
