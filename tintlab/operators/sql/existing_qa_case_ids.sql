-- Distinct batch case ids that are already stored.
WITH trimmed AS (
    SELECT regexp_replace(CASE WHEN "case_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "case_date" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "complaint_date",
           regexp_replace(CASE WHEN "case_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "case_id" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "case_id",
           regexp_replace(CASE WHEN "country" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "country" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "country",
           regexp_replace(CASE WHEN "region" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "region" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "region",
           regexp_replace(CASE WHEN "province" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "province" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "province",
           regexp_replace(CASE WHEN "shop_types" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "shop_types" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "shop_type",
           regexp_replace(CASE WHEN "store_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "store_name" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "store_name",
           regexp_replace(CASE WHEN "product_code" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_code" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_code",
           regexp_replace(CASE WHEN "product_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_name" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_name",
           regexp_replace(CASE WHEN "product_type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_type" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_type",
           regexp_replace(CASE WHEN "brand" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "brand" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "brand",
           regexp_replace(CASE WHEN "lot" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "lot" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "lot",
           regexp_replace(CASE WHEN "lot_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "lot_date" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "lot_date",
           regexp_replace(CASE WHEN "color_no_ex_0000" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "color_no_ex_0000" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "color_no",
           regexp_replace(CASE WHEN "primer" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "primer" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "primer",
           regexp_replace(CASE WHEN "problem" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "problem" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "problem",
           regexp_replace(CASE WHEN "problem_type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "problem_type" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "problem_type",
           regexp_replace(CASE WHEN "inspctor" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "inspctor" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "inspector",
           regexp_replace(CASE WHEN "action_details" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "action_details" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "action_details",
           regexp_replace(CASE WHEN "corrective_action" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "corrective_action" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "corrective_action",
           regexp_replace(CASE WHEN "person_in_charge" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "person_in_charge" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "person_in_charge"
    FROM qa_form_batch
    WHERE CASE WHEN "case_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "case_date" END IS NOT NULL OR CASE WHEN "case_id" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "case_id" END IS NOT NULL OR CASE WHEN "country" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "country" END IS NOT NULL OR CASE WHEN "region" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "region" END IS NOT NULL OR CASE WHEN "province" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "province" END IS NOT NULL OR CASE WHEN "shop_types" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "shop_types" END IS NOT NULL OR CASE WHEN "store_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "store_name" END IS NOT NULL OR CASE WHEN "product_code" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_code" END IS NOT NULL OR CASE WHEN "product_name" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_name" END IS NOT NULL OR CASE WHEN "product_type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_type" END IS NOT NULL OR CASE WHEN "brand" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "brand" END IS NOT NULL OR CASE WHEN "lot" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "lot" END IS NOT NULL OR CASE WHEN "lot_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "lot_date" END IS NOT NULL OR CASE WHEN "color_no_ex_0000" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "color_no_ex_0000" END IS NOT NULL OR CASE WHEN "primer" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "primer" END IS NOT NULL OR CASE WHEN "problem" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "problem" END IS NOT NULL OR CASE WHEN "problem_type" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "problem_type" END IS NOT NULL OR CASE WHEN "inspctor" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "inspctor" END IS NOT NULL OR CASE WHEN "action_details" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "action_details" END IS NOT NULL OR CASE WHEN "corrective_action" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "corrective_action" END IS NOT NULL OR CASE WHEN "person_in_charge" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "person_in_charge" END IS NOT NULL OR CASE WHEN "remark" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "remark" END IS NOT NULL
),
cleaned AS (
    SELECT CASE WHEN "complaint_date" IN ('', 'nan', 'None') THEN NULL ELSE "complaint_date" END AS "complaint_date",
           CASE WHEN "case_id" IN ('', 'nan', 'None') THEN NULL ELSE "case_id" END AS "case_id",
           CASE WHEN "country" IN ('', 'nan', 'None') THEN NULL ELSE "country" END AS "country",
           CASE WHEN "region" IN ('', 'nan', 'None') THEN NULL ELSE "region" END AS "region",
           CASE WHEN "province" IN ('', 'nan', 'None') THEN NULL ELSE "province" END AS "province",
           CASE WHEN "shop_type" IN ('', 'nan', 'None') THEN NULL ELSE "shop_type" END AS "shop_type",
           CASE WHEN "store_name" IN ('', 'nan', 'None') THEN NULL ELSE "store_name" END AS "store_name",
           CASE WHEN "product_code" IN ('', 'nan', 'None') THEN NULL ELSE "product_code" END AS "product_code",
           CASE WHEN "product_name" IN ('', 'nan', 'None') THEN NULL ELSE "product_name" END AS "product_name",
           CASE WHEN "product_type" IN ('', 'nan', 'None') THEN NULL ELSE "product_type" END AS "product_type",
           CASE WHEN "brand" IN ('', 'nan', 'None') THEN NULL ELSE "brand" END AS "brand",
           CASE WHEN "lot" IN ('', 'nan', 'None') THEN NULL ELSE "lot" END AS "lot",
           CASE WHEN "lot_date" IN ('', 'nan', 'None') THEN NULL ELSE "lot_date" END AS "lot_date",
           CASE WHEN "color_no" IN ('', 'nan', 'None') THEN NULL ELSE "color_no" END AS "color_no",
           CASE WHEN "primer" IN ('', 'nan', 'None') THEN NULL ELSE "primer" END AS "primer",
           CASE WHEN "problem" IN ('', 'nan', 'None') THEN NULL ELSE "problem" END AS "problem",
           CASE WHEN "problem_type" IN ('', 'nan', 'None') THEN NULL ELSE "problem_type" END AS "problem_type",
           CASE WHEN "inspector" IN ('', 'nan', 'None') THEN NULL ELSE "inspector" END AS "inspector",
           CASE WHEN "action_details" IN ('', 'nan', 'None') THEN NULL ELSE "action_details" END AS "action_details",
           CASE WHEN "corrective_action" IN ('', 'nan', 'None') THEN NULL ELSE "corrective_action" END AS "corrective_action",
           CASE WHEN "person_in_charge" IN ('', 'nan', 'None') THEN NULL ELSE "person_in_charge" END AS "person_in_charge"
    FROM trimmed
),
typed AS (
    SELECT case_id AS case_id,
           CASE WHEN regexp_full_match(complaint_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CAST(coalesce(try_strptime(complaint_date, '%Y-%m-%d'), try_strptime(complaint_date, '%Y-%m-%d %H:%M:%S')) AS DATE) END AS complaint_date,
           country AS country,
           region AS region,
           province AS province,
           shop_type AS shop_type,
           store_name AS store_name,
           product_code AS product_code,
           product_name AS product_name,
           product_type AS product_type,
           brand AS brand,
           CAST(NULL AS VARCHAR) AS product_subtype,
           CAST(NULL AS VARCHAR) AS product_series,
           CAST(NULL AS VARCHAR) AS product_grade,
           CAST(NULL AS VARCHAR) AS product_line,
           lot AS lot,
           CASE WHEN regexp_full_match(lot_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CAST(coalesce(try_strptime(lot_date, '%Y-%m-%d'), try_strptime(lot_date, '%Y-%m-%d %H:%M:%S')) AS DATE) END AS lot_date,
           color_no AS color_no,
           primer AS primer,
           problem AS problem,
           problem_type AS problem_type,
           inspector AS inspector,
           action_details AS action_details,
           corrective_action AS corrective_action,
           person_in_charge AS person_in_charge,
           CAST(getvariable('load_time') AS TIMESTAMP) AS upload_timestamp
    FROM cleaned
),
qa_batch AS (
    SELECT * FROM (SELECT concat(coalesce(case_id, ''), '_', coalesce(strftime(complaint_date, '%Y-%m-%d'), ''), '_', coalesce(store_name, '')) AS unique_id, case_id, complaint_date, country, region, province, shop_type, store_name, product_code, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line, lot, lot_date, color_no, primer, problem, problem_type, inspector, action_details, corrective_action, person_in_charge, upload_timestamp FROM typed) AS k
    WHERE length(unique_id) > 2
)
SELECT DISTINCT case_id FROM qa_batch
WHERE case_id IN (SELECT case_id FROM qa_complaints WHERE case_id IS NOT NULL)
