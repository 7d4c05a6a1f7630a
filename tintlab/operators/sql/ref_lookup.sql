-- One row per non-blank product code with the attributes of its latest master row.
SELECT product_code, r.product_name, r.product_type, r.brand, r.product_subtype, r.product_series,
       r.product_grade, r.product_line
FROM (
    SELECT product_code,
           arg_max({'product_name': product_name, 'product_type': product_type, 'brand': brand,
                    'product_subtype': product_subtype, 'product_series': product_series,
                    'product_grade': product_grade, 'product_line': product_line}, updated_at) AS r
    FROM product_ref
    WHERE product_code IS NOT NULL AND product_code <> ''
    GROUP BY product_code
) AS latest
