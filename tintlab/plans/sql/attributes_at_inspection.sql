-- Every inspection with the attributes that the product master held on its date.
SELECT q.qc_unique_id, q.product_code, q.lot, q.qc_number, q.inspection_date, q.status,
       r.product_name, r.product_type, r.brand, r.product_subtype, r.product_series, r.product_grade, r.product_line,
       r.updated_at AS valid_from
FROM qc_inspections q
LEFT JOIN LATERAL (
    SELECT * FROM product_ref r
    WHERE r.product_code = q.product_code AND CAST(r.updated_at AS DATE) <= q.inspection_date
    ORDER BY r.updated_at DESC, r.product_name DESC NULLS LAST, r.product_type DESC NULLS LAST, r.brand DESC NULLS LAST,
             r.product_subtype DESC NULLS LAST, r.product_series DESC NULLS LAST, r.product_grade DESC NULLS LAST, r.product_line DESC NULLS LAST
    LIMIT 1
) r ON true
