-- Share of lots still free of complaints by days since their first inspection, for lots that ever failed and others.
WITH lots AS (
    SELECT product_code, lot, min(inspection_date) AS start, coalesce(bool_or(status = 'ไม่ผ่าน'), false) AS ever_failed
    FROM qc_inspections WHERE product_code IS NOT NULL AND lot IS NOT NULL
    GROUP BY ALL HAVING min(inspection_date) IS NOT NULL
), firsts AS (
    SELECT l.*, (SELECT min(complaint_date) FROM qa_complaints a
                 WHERE a.product_code = l.product_code AND a.lot = l.lot AND a.complaint_date >= l.start) AS first,
           (SELECT max(complaint_date) FROM qa_complaints) AS last
    FROM lots l
), times AS (
    SELECT ever_failed, CAST(coalesce(first, last) - start AS BIGINT) AS days, first IS NOT NULL AS complained
    FROM firsts WHERE start <= last
), steps AS (
    SELECT t.ever_failed, t.days, count(*) AS complained,
           (SELECT count(*) FROM times r WHERE r.ever_failed = t.ever_failed AND r.days >= t.days) AS at_risk
    FROM times t WHERE complained GROUP BY t.ever_failed, t.days
)
SELECT ever_failed, days, at_risk, complained,
       (SELECT product(1 - p.complained / p.at_risk) FROM steps p WHERE p.ever_failed = s.ever_failed AND p.days <= s.days) AS complaint_free
FROM steps s
