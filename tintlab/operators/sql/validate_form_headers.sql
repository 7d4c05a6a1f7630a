-- Required headers of each form extract that are absent, in the order they are required.
WITH required AS (
    SELECT 'qa' AS form, 'qa_form_batch' AS tbl,
           ['case_date', 'case_id', 'country', 'region', 'province', 'shop_types', 'store_name', 'product_code',
            'lot', 'lot_date', 'color_no_ex_0000', 'primer', 'problem', 'inspctor', 'action_details',
            'corrective_action', 'person_in_charge'] AS names
    UNION ALL SELECT 'qc', 'qc_form_batch', ['caseid', 'qc_date', 'base', 'product_code', 'lot', 'qc_no', 'status']
    UNION ALL SELECT 'ref', 'ref_form_batch', ['product_code']
),
present AS (
    SELECT table_name, list(column_name) AS have FROM information_schema.columns GROUP BY table_name
)
SELECT r.form,
       len(list_filter(r.names, lambda x: NOT list_contains(p.have, x))) = 0 AS ok,
       list_filter(r.names, lambda x: NOT list_contains(p.have, x)) AS missing
FROM required AS r JOIN present AS p ON p.table_name = r.tbl
