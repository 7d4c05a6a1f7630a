-- Sets of criteria that failed in the same lots, with the lift over independent failures.
WITH lots AS (
    SELECT product_code, lot, [bool_or(NOT t1_clarity), bool_or(NOT t2_color), bool_or(NOT t3_viscosity), bool_or(NOT t4_density),
           bool_or(NOT t5_hide_power), bool_or(NOT t6_ph), bool_or(NOT t7_gloss), bool_or(NOT t8_adhesion), bool_or(NOT t9_performance)] AS failed
    FROM qc_inspections WHERE product_code IS NOT NULL AND lot IS NOT NULL GROUP BY ALL
), names AS (
    SELECT ['t1_clarity', 't2_color', 't3_viscosity', 't4_density', 't5_hide_power', 't6_ph', 't7_gloss', 't8_adhesion', 't9_performance'] AS name
), singles AS (
    SELECT i, count(*) FILTER (WHERE failed[i]) / count(*) AS share FROM lots, range(1, 10) r(i) GROUP BY i
), sets AS (
    SELECT s, i FROM range(512) a(s), range(1, 10) r(i) WHERE bit_count(s) >= 2 AND (s >> (i - 1)) & 1 = 1
), together AS (
    SELECT s, count(*) AS lots FROM (
        SELECT s, l.rowid_ FROM sets, (SELECT *, row_number() OVER () AS rowid_ FROM lots) l GROUP BY s, l.rowid_ HAVING bool_and(coalesce(failed[i], false))
    ) GROUP BY s
)
SELECT (SELECT string_agg(name[i], ',' ORDER BY i) FROM sets x, names WHERE x.s = t.s) AS criteria, lots,
       lots / (SELECT count(*) FROM lots) / (SELECT product(share) FROM sets x JOIN singles USING (i) WHERE x.s = t.s) AS lift
FROM together t
