-- Monthly failed inspections counting every round, and only each lot's latest round.
WITH flagged AS (
    SELECT CAST(date_trunc('month', inspection_date) AS DATE) AS inspection_month,
           CASE WHEN status = 'ไม่ผ่าน' THEN 1 ELSE 0 END AS is_failed,
           CASE WHEN row_number() OVER (PARTITION BY product_code, lot
                                        ORDER BY qc_number DESC NULLS LAST, upload_timestamp DESC NULLS LAST) = 1
                THEN 1 ELSE 0 END AS is_latest
    FROM qc_inspections
)
SELECT inspection_month, count(*) AS inspections,
       count(CASE WHEN is_failed = 1 THEN 1 END) AS failures_all,
       count(CASE WHEN is_failed = 1 AND is_latest = 1 THEN 1 END) AS failures_latest
FROM flagged
GROUP BY inspection_month
