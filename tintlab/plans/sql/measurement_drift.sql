-- Two-sided cumulative sums of each product's daily mean readings, one day after the other.
WITH RECURSIVE long AS (
    UNPIVOT (SELECT product_code, inspection_date, COLUMNS('^d[0-9]') FROM qc_inspections WHERE product_code IS NOT NULL AND inspection_date IS NOT NULL)
    ON COLUMNS('^d[0-9]') INTO NAME measurement VALUE value
), daily AS (
    SELECT product_code, measurement, inspection_date, avg(value) AS v FROM long WHERE isfinite(value) GROUP BY ALL
), series AS (
    SELECT product_code, measurement, avg(v) AS m, stddev_samp(v) AS s FROM daily GROUP BY ALL
    HAVING max(v) - min(v) > 1e-9 * greatest(abs(max(v)), abs(min(v)))
), steps AS (
    SELECT d.*, (v - m) / s AS z, row_number() OVER (PARTITION BY product_code, measurement ORDER BY inspection_date) AS i
    FROM daily d JOIN series USING (product_code, measurement)
), sums AS (
    SELECT product_code, measurement, inspection_date, v, i, greatest(0, z - 0.5) AS high, greatest(0, -z - 0.5) AS low FROM steps WHERE i = 1
    UNION ALL
    SELECT t.product_code, t.measurement, t.inspection_date, t.v, t.i, greatest(0, high + z - 0.5), greatest(0, low - z - 0.5)
    FROM sums s JOIN steps t ON t.product_code = s.product_code AND t.measurement = s.measurement AND t.i = s.i + 1
)
SELECT product_code, measurement, inspection_date, 'high' AS direction, v AS day_mean, high AS cusum FROM sums WHERE high > 4
UNION ALL
SELECT product_code, measurement, inspection_date, 'low', v, low FROM sums WHERE low > 4
