-- Product codes held by more than one master row.
SELECT product_code, count(*) AS rows,
       count(DISTINCT (product_name, product_type, brand, product_subtype, product_series, product_grade, product_line)) AS attribute_versions,
       min(updated_at) AS first_updated, max(updated_at) AS last_updated
FROM product_ref
GROUP BY product_code
HAVING count(*) >= 2
