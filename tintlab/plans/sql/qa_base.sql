-- Row-level complaints with month, problem group and follow-up completion flags.
-- White space is trimmed in the Unicode sense (separators, NEL, U+001C..U+001F included).
SELECT complaint_date,
       CAST(date_trunc('month', complaint_date) AS DATE) AS complaint_month,
       case_id, country, region, province, shop_type, store_name, product_code,
       product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
       lot, lot_date, color_no, primer, problem_type, problem,
       coalesce(
           nullif(regexp_replace(problem_type, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), ''),
           nullif(regexp_replace(problem, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), ''),
           'ไม่ระบุ') AS problem_group,
       inspector, action_details, corrective_action, person_in_charge,
       CAST(CASE WHEN coalesce(regexp_replace(action_details, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' THEN 1 ELSE 0 END AS INTEGER) AS has_action,
       CAST(CASE WHEN coalesce(regexp_replace(corrective_action, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' THEN 1 ELSE 0 END AS INTEGER) AS has_corrective,
       CAST(CASE WHEN coalesce(regexp_replace(person_in_charge, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' THEN 1 ELSE 0 END AS INTEGER) AS has_pic,
       upload_timestamp
FROM qa_complaints
