-- Per code, stored rows whose copied attributes differ from the master's latest row (NULL equals NULL).
WITH lookup AS (
    SELECT product_code,
           arg_max({'a': product_name, 'b': product_type, 'c': brand, 'd': product_subtype, 'e': product_series,
                    'f': product_grade, 'g': product_line}, updated_at) AS cur
    FROM product_ref
    WHERE product_code IS NOT NULL AND product_code <> ''
    GROUP BY product_code
),
qc AS (
    SELECT q.product_code, count(*) AS n
    FROM qc_inspections AS q JOIN lookup AS l ON q.product_code = l.product_code
    WHERE q.product_name IS DISTINCT FROM l.cur.a OR q.product_type IS DISTINCT FROM l.cur.b
       OR q.brand IS DISTINCT FROM l.cur.c OR q.product_subtype IS DISTINCT FROM l.cur.d
       OR q.product_series IS DISTINCT FROM l.cur.e OR q.product_grade IS DISTINCT FROM l.cur.f
       OR q.product_line IS DISTINCT FROM l.cur.g
    GROUP BY q.product_code
),
qa AS (
    SELECT q.product_code, count(*) AS n
    FROM qa_complaints AS q JOIN lookup AS l ON q.product_code = l.product_code
    WHERE q.product_name IS DISTINCT FROM l.cur.a OR q.product_type IS DISTINCT FROM l.cur.b
       OR q.brand IS DISTINCT FROM l.cur.c OR q.product_subtype IS DISTINCT FROM l.cur.d
       OR q.product_series IS DISTINCT FROM l.cur.e OR q.product_grade IS DISTINCT FROM l.cur.f
       OR q.product_line IS DISTINCT FROM l.cur.g
    GROUP BY q.product_code
)
SELECT coalesce(qc.product_code, qa.product_code) AS product_code,
       coalesce(qc.n, 0) AS qc_stale, coalesce(qa.n, 0) AS qa_stale
FROM qc FULL OUTER JOIN qa ON qc.product_code = qa.product_code
