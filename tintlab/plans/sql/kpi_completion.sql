-- Monthly share of complaints with action details, corrective action and a person in charge.
SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS complaint_month,
       count(*) AS complaints,
       avg(CASE WHEN coalesce(regexp_replace(action_details, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' THEN 1.0 ELSE 0.0 END)::DOUBLE AS action_pct,
       avg(CASE WHEN coalesce(regexp_replace(corrective_action, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' THEN 1.0 ELSE 0.0 END)::DOUBLE AS corrective_pct,
       avg(CASE WHEN coalesce(regexp_replace(person_in_charge, '^[\s\p{Z}\x0b\x1c-\x1f\x{85}]+|[\s\p{Z}\x0b\x1c-\x1f\x{85}]+$', '', 'g'), '') <> '' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pic_pct
FROM qa_complaints
GROUP BY 1
