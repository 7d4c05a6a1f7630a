-- Lots that needed more than one round: rounds used, final status and note, first and last dates.
SELECT CAST(date_trunc('month', min(inspection_date)) AS DATE) AS inspection_month,
       case_id, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
       product_code, lot, base,
       max(qc_number) AS max_qc_rounds,
       (array_agg(status ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST))[1] AS final_status,
       (array_agg(note ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST))[1] AS latest_note,
       min(inspection_date) AS first_inspection_date,
       max(inspection_date) AS last_inspection_date
FROM qc_inspections
GROUP BY case_id, product_name, product_type, brand, product_subtype, product_series, product_grade, product_line,
         product_code, lot, base
HAVING max(qc_number) > 1
