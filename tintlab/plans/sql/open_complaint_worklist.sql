-- Complaints without complete follow-up, with the inspection results of their lot.
WITH base AS (
    SELECT *,
           coalesce(
               nullif(regexp_replace(problem_type, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), ''),
               nullif(regexp_replace(problem, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), ''),
               'ไม่ระบุ') AS problem_group,
           CAST(coalesce(regexp_replace(action_details, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' AS BIGINT) AS has_action,
           CAST(coalesce(regexp_replace(corrective_action, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' AS BIGINT) AS has_corrective,
           CAST(coalesce(regexp_replace(person_in_charge, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' AS BIGINT) AS has_pic
    FROM qa_complaints
), lots AS (
    SELECT product_code, lot, count(DISTINCT qc_number) AS rounds,
           list_filter([
               CASE WHEN bool_or(NOT t1_clarity) THEN 't1_clarity' END, CASE WHEN bool_or(NOT t2_color) THEN 't2_color' END,
               CASE WHEN bool_or(NOT t3_viscosity) THEN 't3_viscosity' END, CASE WHEN bool_or(NOT t4_density) THEN 't4_density' END,
               CASE WHEN bool_or(NOT t5_hide_power) THEN 't5_hide_power' END, CASE WHEN bool_or(NOT t6_ph) THEN 't6_ph' END,
               CASE WHEN bool_or(NOT t7_gloss) THEN 't7_gloss' END, CASE WHEN bool_or(NOT t8_adhesion) THEN 't8_adhesion' END,
               CASE WHEN bool_or(NOT t9_performance) THEN 't9_performance' END], lambda x: x IS NOT NULL) AS failed_criteria,
           CASE WHEN bool_or(status = 'ไม่ผ่าน') THEN '🔴 High Risk' WHEN bool_or(status = 'ผ่าน') THEN '🟡 Investigate' ELSE 'Unknown' END AS risk_flag
    FROM qc_inspections WHERE product_code IS NOT NULL AND lot IS NOT NULL GROUP BY ALL
)
SELECT b.unique_id, b.case_id, b.complaint_date, b.product_code, b.lot, b.problem_group, b.has_action, b.has_corrective, b.has_pic,
       coalesce(l.rounds, 0) AS rounds, coalesce(l.failed_criteria, []) AS failed_criteria, coalesce(l.risk_flag, 'No QC Data') AS risk_flag,
       (SELECT count(DISTINCT a.case_id) FROM qa_complaints a WHERE a.product_code = b.product_code AND a.lot = b.lot) AS lot_cases
FROM base b LEFT JOIN lots l ON l.product_code = b.product_code AND l.lot = b.lot
WHERE b.has_action = 0 OR b.has_corrective = 0 OR b.has_pic = 0
