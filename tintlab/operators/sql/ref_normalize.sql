-- Raw master extract to product master rows.
-- Rows carry the run's load time, read from the DuckDB variable load_time.
WITH trimmed AS (
    SELECT regexp_replace(CASE WHEN "product_code" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_code" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_code",
           regexp_replace(CASE WHEN "product_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_name" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_name",
           regexp_replace(CASE WHEN "product_type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_type" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_type",
           regexp_replace(CASE WHEN "brand" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "brand" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "brand",
           regexp_replace(CASE WHEN "product_subtype" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_subtype" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_subtype",
           regexp_replace(CASE WHEN "product_series" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_series" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_series",
           regexp_replace(CASE WHEN "product_grade" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_grade" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_grade",
           regexp_replace(CASE WHEN "product_line" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_line" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_line"
    FROM ref_form_batch
    WHERE CASE WHEN "product_code" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_code" END IS NOT NULL OR CASE WHEN "product_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_name" END IS NOT NULL OR CASE WHEN "product_type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_type" END IS NOT NULL OR CASE WHEN "brand" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "brand" END IS NOT NULL OR CASE WHEN "product_subtype" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_subtype" END IS NOT NULL OR CASE WHEN "product_series" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_series" END IS NOT NULL OR CASE WHEN "product_grade" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_grade" END IS NOT NULL OR CASE WHEN "product_line" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_line" END IS NOT NULL OR CASE WHEN "note" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "note" END IS NOT NULL
),
cleaned AS (
    SELECT CASE WHEN "product_code" IN ('', 'nan', 'None') THEN NULL ELSE "product_code" END AS "product_code",
           CASE WHEN "product_name" IN ('', 'nan', 'None') THEN NULL ELSE "product_name" END AS "product_name",
           CASE WHEN "product_type" IN ('', 'nan', 'None') THEN NULL ELSE "product_type" END AS "product_type",
           CASE WHEN "brand" IN ('', 'nan', 'None') THEN NULL ELSE "brand" END AS "brand",
           CASE WHEN "product_subtype" IN ('', 'nan', 'None') THEN NULL ELSE "product_subtype" END AS "product_subtype",
           CASE WHEN "product_series" IN ('', 'nan', 'None') THEN NULL ELSE "product_series" END AS "product_series",
           CASE WHEN "product_grade" IN ('', 'nan', 'None') THEN NULL ELSE "product_grade" END AS "product_grade",
           CASE WHEN "product_line" IN ('', 'nan', 'None') THEN NULL ELSE "product_line" END AS "product_line"
    FROM trimmed
),
ref_batch AS (
    SELECT product_code, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line, CAST(getvariable('load_time') AS TIMESTAMP) AS updated_at
    FROM cleaned
    WHERE product_code IS NOT NULL
)
SELECT * FROM ref_batch
