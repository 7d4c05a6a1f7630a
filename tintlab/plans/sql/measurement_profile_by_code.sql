-- Per product code and measurement: readings, mean, minimum, maximum, sample standard deviation.
WITH m AS (
    UNPIVOT (SELECT product_code, d1_clarity, d2_1_color_upper, d2_2_color_lower, d2_3_color_upper_approved,
                    d2_4_color_lower_approved, d3_viscosity, d4_density, d5_hide_power, d6_ph, d7_1_gloss_upper,
                    d7_2_gloss_lower, d8_adhesion, d9_performance
             FROM qc_inspections WHERE product_code IS NOT NULL)
    ON d1_clarity, d2_1_color_upper, d2_2_color_lower, d2_3_color_upper_approved, d2_4_color_lower_approved,
       d3_viscosity, d4_density, d5_hide_power, d6_ph, d7_1_gloss_upper, d7_2_gloss_lower, d8_adhesion, d9_performance
    INTO NAME measurement VALUE value
)
SELECT product_code, measurement, count(*) AS n, avg(value) AS mean, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS stddev
FROM m
GROUP BY product_code, measurement
