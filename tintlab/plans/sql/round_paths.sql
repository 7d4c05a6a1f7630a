-- Lots by the results of their rounds in order: F failed, P passed, ? neither, a before it for added chemicals.
WITH rounds AS (
    SELECT product_code, lot, qc_number,
           CASE WHEN bool_or(coalesce(chemical_1, '') <> '' OR coalesce(chemical_2, '') <> '' OR coalesce(chemical_3, '') <> '' OR coalesce(chemical_4, '') <> '') THEN 'a' ELSE '' END
           || CASE WHEN bool_or(status = 'ไม่ผ่าน') THEN 'F' WHEN bool_or(status = 'ผ่าน') THEN 'P' ELSE '?' END AS letter
    FROM qc_inspections WHERE product_code IS NOT NULL AND lot IS NOT NULL AND qc_number IS NOT NULL GROUP BY ALL
), lots AS (
    SELECT string_agg(letter, '' ORDER BY qc_number) AS path, count(*) AS rounds FROM rounds GROUP BY product_code, lot
)
SELECT path, rounds, count(*) AS lots FROM lots GROUP BY ALL
