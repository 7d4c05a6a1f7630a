-- Distinct batch inspection keys that are already stored.
WITH trimmed AS (
    SELECT regexp_replace(CASE WHEN "caseid" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "caseid" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "case_id",
           regexp_replace(CASE WHEN "qc_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_date" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "inspection_date",
           regexp_replace(CASE WHEN "qc_month" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_month" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "month",
           regexp_replace(CASE WHEN "base" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "base" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "base",
           regexp_replace(CASE WHEN "product_code" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_code" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "product_code",
           regexp_replace(CASE WHEN "lot" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "lot" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "lot",
           regexp_replace(CASE WHEN "qc_no" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_no" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "qc_number",
           regexp_replace(CASE WHEN "status" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "status" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "status",
           regexp_replace(CASE WHEN "t1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t1" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t1_clarity",
           regexp_replace(CASE WHEN "t2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t2" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t2_color",
           regexp_replace(CASE WHEN "t3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t3" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t3_viscosity",
           regexp_replace(CASE WHEN "t4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t4" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t4_density",
           regexp_replace(CASE WHEN "t5" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t5" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t5_hide_power",
           regexp_replace(CASE WHEN "t6" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t6" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t6_ph",
           regexp_replace(CASE WHEN "t7" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t7" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t7_gloss",
           regexp_replace(CASE WHEN "t8" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t8" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t8_adhesion",
           regexp_replace(CASE WHEN "t9" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t9" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t9_performance",
           regexp_replace(CASE WHEN "t10" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t10" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "t10_request_sample",
           regexp_replace(CASE WHEN "d1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d1" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d1_clarity",
           regexp_replace(CASE WHEN "d2_1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_1" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d2_1_color_upper",
           regexp_replace(CASE WHEN "d2_2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_2" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d2_2_color_lower",
           regexp_replace(CASE WHEN "d2_3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_3" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d2_3_color_upper_approved",
           regexp_replace(CASE WHEN "d2_4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_4" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d2_4_color_lower_approved",
           regexp_replace(CASE WHEN "d3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d3" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d3_viscosity",
           regexp_replace(CASE WHEN "d4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d4" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d4_density",
           regexp_replace(CASE WHEN "d5" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d5" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d5_hide_power",
           regexp_replace(CASE WHEN "d6" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d6" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d6_ph",
           regexp_replace(CASE WHEN "d7_1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d7_1" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d7_1_gloss_upper",
           regexp_replace(CASE WHEN "d7_2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d7_2" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d7_2_gloss_lower",
           regexp_replace(CASE WHEN "d8" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d8" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d8_adhesion",
           regexp_replace(CASE WHEN "d9" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d9" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "d9_performance",
           regexp_replace(CASE WHEN "chem_1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_1" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "chemical_1",
           regexp_replace(CASE WHEN "qty_1_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_1_pct" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "quantity_1_pct",
           regexp_replace(CASE WHEN "chem_2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_2" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "chemical_2",
           regexp_replace(CASE WHEN "qty_2_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_2_pct" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "quantity_2_pct",
           regexp_replace(CASE WHEN "chem_3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_3" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "chemical_3",
           regexp_replace(CASE WHEN "qty_3_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_3_pct" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "quantity_3_pct",
           regexp_replace(CASE WHEN "chem_4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_4" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "chemical_4",
           regexp_replace(CASE WHEN "qty_4_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_4_pct" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "quantity_4_pct",
           regexp_replace(CASE WHEN "formula" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "formula" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "remarks",
           regexp_replace(CASE WHEN "qc_time" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_time" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "time_used",
           regexp_replace(CASE WHEN "extra_info" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "extra_info" END, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g') AS "note"
    FROM qc_form_batch
    WHERE CASE WHEN "caseid" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "caseid" END IS NOT NULL OR CASE WHEN "qc_date" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_date" END IS NOT NULL OR CASE WHEN "qc_month" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_month" END IS NOT NULL OR CASE WHEN "base" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "base" END IS NOT NULL OR CASE WHEN "product_code" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product_code" END IS NOT NULL OR CASE WHEN "lot" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "lot" END IS NOT NULL OR CASE WHEN "qc_no" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_no" END IS NOT NULL OR CASE WHEN "status" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "status" END IS NOT NULL OR CASE WHEN "t1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t1" END IS NOT NULL OR CASE WHEN "t2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t2" END IS NOT NULL OR CASE WHEN "t3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t3" END IS NOT NULL OR CASE WHEN "t4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t4" END IS NOT NULL OR CASE WHEN "t5" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t5" END IS NOT NULL OR CASE WHEN "t6" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t6" END IS NOT NULL OR CASE WHEN "t7" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t7" END IS NOT NULL OR CASE WHEN "t8" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t8" END IS NOT NULL OR CASE WHEN "t9" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t9" END IS NOT NULL OR CASE WHEN "t10" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "t10" END IS NOT NULL OR CASE WHEN "d1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d1" END IS NOT NULL OR CASE WHEN "d2_1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_1" END IS NOT NULL OR CASE WHEN "d2_2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_2" END IS NOT NULL OR CASE WHEN "d2_3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_3" END IS NOT NULL OR CASE WHEN "d2_4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d2_4" END IS NOT NULL OR CASE WHEN "d3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d3" END IS NOT NULL OR CASE WHEN "d4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d4" END IS NOT NULL OR CASE WHEN "d5" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d5" END IS NOT NULL OR CASE WHEN "d6" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d6" END IS NOT NULL OR CASE WHEN "d7_1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d7_1" END IS NOT NULL OR CASE WHEN "d7_2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d7_2" END IS NOT NULL OR CASE WHEN "d8" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d8" END IS NOT NULL OR CASE WHEN "d9" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "d9" END IS NOT NULL OR CASE WHEN "chem_1" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_1" END IS NOT NULL OR CASE WHEN "qty_1_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_1_pct" END IS NOT NULL OR CASE WHEN "chem_2" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_2" END IS NOT NULL OR CASE WHEN "qty_2_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_2_pct" END IS NOT NULL OR CASE WHEN "chem_3" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_3" END IS NOT NULL OR CASE WHEN "qty_3_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_3_pct" END IS NOT NULL OR CASE WHEN "chem_4" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "chem_4" END IS NOT NULL OR CASE WHEN "qty_4_pct" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qty_4_pct" END IS NOT NULL OR CASE WHEN "formula" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "formula" END IS NOT NULL OR CASE WHEN "qc_time" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "qc_time" END IS NOT NULL OR CASE WHEN "extra_info" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "extra_info" END IS NOT NULL OR CASE WHEN "unnamed_45" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "unnamed_45" END IS NOT NULL
),
cleaned AS (
    SELECT CASE WHEN "case_id" IN ('', 'nan', 'None') THEN NULL ELSE "case_id" END AS "case_id",
           CASE WHEN "inspection_date" IN ('', 'nan', 'None') THEN NULL ELSE "inspection_date" END AS "inspection_date",
           CASE WHEN "month" IN ('', 'nan', 'None') THEN NULL ELSE "month" END AS "month",
           CASE WHEN "base" IN ('', 'nan', 'None') THEN NULL ELSE "base" END AS "base",
           CASE WHEN "product_code" IN ('', 'nan', 'None') THEN NULL ELSE "product_code" END AS "product_code",
           CASE WHEN "lot" IN ('', 'nan', 'None') THEN NULL ELSE "lot" END AS "lot",
           CASE WHEN "qc_number" IN ('', 'nan', 'None') THEN NULL ELSE "qc_number" END AS "qc_number",
           CASE WHEN "status" IN ('', 'nan', 'None') THEN NULL ELSE "status" END AS "status",
           CASE WHEN "t1_clarity" IN ('', 'nan', 'None') THEN NULL ELSE "t1_clarity" END AS "t1_clarity",
           CASE WHEN "t2_color" IN ('', 'nan', 'None') THEN NULL ELSE "t2_color" END AS "t2_color",
           CASE WHEN "t3_viscosity" IN ('', 'nan', 'None') THEN NULL ELSE "t3_viscosity" END AS "t3_viscosity",
           CASE WHEN "t4_density" IN ('', 'nan', 'None') THEN NULL ELSE "t4_density" END AS "t4_density",
           CASE WHEN "t5_hide_power" IN ('', 'nan', 'None') THEN NULL ELSE "t5_hide_power" END AS "t5_hide_power",
           CASE WHEN "t6_ph" IN ('', 'nan', 'None') THEN NULL ELSE "t6_ph" END AS "t6_ph",
           CASE WHEN "t7_gloss" IN ('', 'nan', 'None') THEN NULL ELSE "t7_gloss" END AS "t7_gloss",
           CASE WHEN "t8_adhesion" IN ('', 'nan', 'None') THEN NULL ELSE "t8_adhesion" END AS "t8_adhesion",
           CASE WHEN "t9_performance" IN ('', 'nan', 'None') THEN NULL ELSE "t9_performance" END AS "t9_performance",
           CASE WHEN "t10_request_sample" IN ('', 'nan', 'None') THEN NULL ELSE "t10_request_sample" END AS "t10_request_sample",
           CASE WHEN "d1_clarity" IN ('', 'nan', 'None') THEN NULL ELSE "d1_clarity" END AS "d1_clarity",
           CASE WHEN "d2_1_color_upper" IN ('', 'nan', 'None') THEN NULL ELSE "d2_1_color_upper" END AS "d2_1_color_upper",
           CASE WHEN "d2_2_color_lower" IN ('', 'nan', 'None') THEN NULL ELSE "d2_2_color_lower" END AS "d2_2_color_lower",
           CASE WHEN "d2_3_color_upper_approved" IN ('', 'nan', 'None') THEN NULL ELSE "d2_3_color_upper_approved" END AS "d2_3_color_upper_approved",
           CASE WHEN "d2_4_color_lower_approved" IN ('', 'nan', 'None') THEN NULL ELSE "d2_4_color_lower_approved" END AS "d2_4_color_lower_approved",
           CASE WHEN "d3_viscosity" IN ('', 'nan', 'None') THEN NULL ELSE "d3_viscosity" END AS "d3_viscosity",
           CASE WHEN "d4_density" IN ('', 'nan', 'None') THEN NULL ELSE "d4_density" END AS "d4_density",
           CASE WHEN "d5_hide_power" IN ('', 'nan', 'None') THEN NULL ELSE "d5_hide_power" END AS "d5_hide_power",
           CASE WHEN "d6_ph" IN ('', 'nan', 'None') THEN NULL ELSE "d6_ph" END AS "d6_ph",
           CASE WHEN "d7_1_gloss_upper" IN ('', 'nan', 'None') THEN NULL ELSE "d7_1_gloss_upper" END AS "d7_1_gloss_upper",
           CASE WHEN "d7_2_gloss_lower" IN ('', 'nan', 'None') THEN NULL ELSE "d7_2_gloss_lower" END AS "d7_2_gloss_lower",
           CASE WHEN "d8_adhesion" IN ('', 'nan', 'None') THEN NULL ELSE "d8_adhesion" END AS "d8_adhesion",
           CASE WHEN "d9_performance" IN ('', 'nan', 'None') THEN NULL ELSE "d9_performance" END AS "d9_performance",
           CASE WHEN "chemical_1" IN ('', 'nan', 'None') THEN NULL ELSE "chemical_1" END AS "chemical_1",
           CASE WHEN "quantity_1_pct" IN ('', 'nan', 'None') THEN NULL ELSE "quantity_1_pct" END AS "quantity_1_pct",
           CASE WHEN "chemical_2" IN ('', 'nan', 'None') THEN NULL ELSE "chemical_2" END AS "chemical_2",
           CASE WHEN "quantity_2_pct" IN ('', 'nan', 'None') THEN NULL ELSE "quantity_2_pct" END AS "quantity_2_pct",
           CASE WHEN "chemical_3" IN ('', 'nan', 'None') THEN NULL ELSE "chemical_3" END AS "chemical_3",
           CASE WHEN "quantity_3_pct" IN ('', 'nan', 'None') THEN NULL ELSE "quantity_3_pct" END AS "quantity_3_pct",
           CASE WHEN "chemical_4" IN ('', 'nan', 'None') THEN NULL ELSE "chemical_4" END AS "chemical_4",
           CASE WHEN "quantity_4_pct" IN ('', 'nan', 'None') THEN NULL ELSE "quantity_4_pct" END AS "quantity_4_pct",
           CASE WHEN "remarks" IN ('', 'nan', 'None') THEN NULL ELSE "remarks" END AS "remarks",
           CASE WHEN "time_used" IN ('', 'nan', 'None') THEN NULL ELSE "time_used" END AS "time_used",
           CASE WHEN "note" IN ('', 'nan', 'None') THEN NULL ELSE "note" END AS "note"
    FROM trimmed
),
typed AS (
    SELECT case_id AS case_id,
           CASE WHEN regexp_full_match(inspection_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CAST(coalesce(try_strptime(inspection_date, '%Y-%m-%d'), try_strptime(inspection_date, '%Y-%m-%d %H:%M:%S')) AS DATE) END AS inspection_date,
           CASE WHEN CASE WHEN regexp_full_match(month, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(month AS DOUBLE) END = floor(CASE WHEN regexp_full_match(month, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(month AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(month, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(month AS DOUBLE) END AS BIGINT) END AS month,
           CAST(NULL AS VARCHAR) AS product_name,
           CAST(NULL AS VARCHAR) AS product_type,
           CAST(NULL AS VARCHAR) AS brand,
           CAST(NULL AS VARCHAR) AS product_subtype,
           CAST(NULL AS VARCHAR) AS product_series,
           CAST(NULL AS VARCHAR) AS product_grade,
           CAST(NULL AS VARCHAR) AS product_line,
           base AS base,
           product_code AS product_code,
           lot AS lot,
           CASE WHEN CASE WHEN regexp_full_match(qc_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(qc_number AS DOUBLE) END = floor(CASE WHEN regexp_full_match(qc_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(qc_number AS DOUBLE) END) THEN TRY_CAST(CASE WHEN regexp_full_match(qc_number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(qc_number AS DOUBLE) END AS BIGINT) END AS qc_number,
           status AS status,
           CASE WHEN t1_clarity = 'ผ่าน' THEN true WHEN t1_clarity = 'ไม่ผ่าน' THEN false END AS t1_clarity,
           CASE WHEN t2_color = 'ผ่าน' THEN true WHEN t2_color = 'ไม่ผ่าน' THEN false END AS t2_color,
           CASE WHEN t3_viscosity = 'ผ่าน' THEN true WHEN t3_viscosity = 'ไม่ผ่าน' THEN false END AS t3_viscosity,
           CASE WHEN t4_density = 'ผ่าน' THEN true WHEN t4_density = 'ไม่ผ่าน' THEN false END AS t4_density,
           CASE WHEN t5_hide_power = 'ผ่าน' THEN true WHEN t5_hide_power = 'ไม่ผ่าน' THEN false END AS t5_hide_power,
           CASE WHEN t6_ph = 'ผ่าน' THEN true WHEN t6_ph = 'ไม่ผ่าน' THEN false END AS t6_ph,
           CASE WHEN t7_gloss = 'ผ่าน' THEN true WHEN t7_gloss = 'ไม่ผ่าน' THEN false END AS t7_gloss,
           CASE WHEN t8_adhesion = 'ผ่าน' THEN true WHEN t8_adhesion = 'ไม่ผ่าน' THEN false END AS t8_adhesion,
           CASE WHEN t9_performance = 'ผ่าน' THEN true WHEN t9_performance = 'ไม่ผ่าน' THEN false END AS t9_performance,
           CASE WHEN t10_request_sample = 'ผ่าน' THEN true WHEN t10_request_sample = 'ไม่ผ่าน' THEN false END AS t10_request_sample,
           CASE WHEN regexp_full_match(d1_clarity, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d1_clarity AS DOUBLE) END AS d1_clarity,
           CASE WHEN regexp_full_match(d2_1_color_upper, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d2_1_color_upper AS DOUBLE) END AS d2_1_color_upper,
           CASE WHEN regexp_full_match(d2_2_color_lower, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d2_2_color_lower AS DOUBLE) END AS d2_2_color_lower,
           CASE WHEN regexp_full_match(d2_3_color_upper_approved, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d2_3_color_upper_approved AS DOUBLE) END AS d2_3_color_upper_approved,
           CASE WHEN regexp_full_match(d2_4_color_lower_approved, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d2_4_color_lower_approved AS DOUBLE) END AS d2_4_color_lower_approved,
           CASE WHEN regexp_full_match(d3_viscosity, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d3_viscosity AS DOUBLE) END AS d3_viscosity,
           CASE WHEN regexp_full_match(d4_density, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d4_density AS DOUBLE) END AS d4_density,
           CASE WHEN regexp_full_match(d5_hide_power, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d5_hide_power AS DOUBLE) END AS d5_hide_power,
           CASE WHEN regexp_full_match(d6_ph, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d6_ph AS DOUBLE) END AS d6_ph,
           CASE WHEN regexp_full_match(d7_1_gloss_upper, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d7_1_gloss_upper AS DOUBLE) END AS d7_1_gloss_upper,
           CASE WHEN regexp_full_match(d7_2_gloss_lower, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d7_2_gloss_lower AS DOUBLE) END AS d7_2_gloss_lower,
           CASE WHEN regexp_full_match(d8_adhesion, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d8_adhesion AS DOUBLE) END AS d8_adhesion,
           CASE WHEN regexp_full_match(d9_performance, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(d9_performance AS DOUBLE) END AS d9_performance,
           chemical_1 AS chemical_1,
           CASE WHEN regexp_full_match(quantity_1_pct, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(quantity_1_pct AS DOUBLE) END AS quantity_1_pct,
           chemical_2 AS chemical_2,
           CASE WHEN regexp_full_match(quantity_2_pct, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(quantity_2_pct AS DOUBLE) END AS quantity_2_pct,
           chemical_3 AS chemical_3,
           CASE WHEN regexp_full_match(quantity_3_pct, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(quantity_3_pct AS DOUBLE) END AS quantity_3_pct,
           chemical_4 AS chemical_4,
           CASE WHEN regexp_full_match(quantity_4_pct, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(quantity_4_pct AS DOUBLE) END AS quantity_4_pct,
           time_used AS time_used,
           note AS note,
           remarks AS remarks,
           CAST(getvariable('load_time') AS TIMESTAMP) AS upload_timestamp
    FROM cleaned
    WHERE case_id IS NOT NULL
),
qc_batch AS (
    SELECT concat(coalesce(case_id, ''), '_', coalesce(strftime(inspection_date, '%Y-%m-%d'), ''), '_', coalesce(product_code, ''), '_', coalesce(lot, ''), '_', coalesce(CAST(qc_number AS VARCHAR), 'NA')) AS qc_unique_id, case_id, inspection_date, month, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line, base, product_code, lot, qc_number, status, t1_clarity, t2_color, t3_viscosity, t4_density, t5_hide_power, t6_ph, t7_gloss, t8_adhesion, t9_performance, t10_request_sample, d1_clarity, d2_1_color_upper, d2_2_color_lower, d2_3_color_upper_approved, d2_4_color_lower_approved, d3_viscosity, d4_density, d5_hide_power, d6_ph, d7_1_gloss_upper, d7_2_gloss_lower, d8_adhesion, d9_performance, chemical_1, quantity_1_pct, chemical_2, quantity_2_pct, chemical_3, quantity_3_pct, chemical_4, quantity_4_pct, time_used, note, remarks, upload_timestamp
    FROM typed
)
SELECT DISTINCT qc_unique_id FROM qc_batch
WHERE qc_unique_id IN (SELECT qc_unique_id FROM qc_inspections WHERE qc_unique_id IS NOT NULL)
