-- Per failed criterion and adjustment chemical: retests in the lot's next round, and passes.
WITH inspections AS (
    SELECT *, row_number() OVER () AS row_id
    FROM qc_inspections
    WHERE product_code IS NOT NULL AND lot IS NOT NULL AND qc_number IS NOT NULL
),
results AS (
    SELECT row_id, product_code, lot, qc_number, criteria_name, ok
    FROM inspections, LATERAL (VALUES
        ('T1 ความละเอียด', t1_clarity),
        ('T2 เฉดสี', t2_color),
        ('T3 ความหนืด', t3_viscosity),
        ('T4 ความหนาแน่น', t4_density),
        ('T5 กำลังซ่อนแสง', t5_hide_power),
        ('T6 กรด-ด่าง', t6_ph),
        ('T7 ความเงา', t7_gloss),
        ('T8 ความติดแน่น', t8_adhesion),
        ('T9 คุณสมบัติการใช้งาน', t9_performance)
    ) AS t(criteria_name, ok)
    WHERE ok IS NOT NULL
),
next_results AS (
    SELECT product_code, lot, qc_number - 1 AS qc_number, criteria_name, bool_and(ok) AS next_ok
    FROM results
    GROUP BY ALL
),
chemicals AS (
    SELECT row_id, chemical_name, sum(pct) AS pct
    FROM inspections, LATERAL (VALUES
        (chemical_1, quantity_1_pct), (chemical_2, quantity_2_pct), (chemical_3, quantity_3_pct), (chemical_4, quantity_4_pct)
    ) AS t(chemical_name, pct)
    WHERE chemical_name <> ''
    GROUP BY ALL
)
SELECT
    r.criteria_name,
    c.chemical_name,
    count(*) AS cases,
    count(next_ok) AS retested,
    count(*) FILTER (next_ok) AS fixed,
    count(*) FILTER (next_ok) / nullif(count(next_ok), 0) AS fix_rate,
    avg(pct) FILTER (next_ok) AS fixed_quantity_pct
FROM results r
JOIN chemicals c USING (row_id)
LEFT JOIN next_results n USING (product_code, lot, qc_number, criteria_name)
WHERE NOT r.ok
GROUP BY ALL
