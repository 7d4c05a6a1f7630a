-- Complaints with product code and lot, joined to every inspection round of that lot, with a risk flag.
SELECT a.case_id AS qa_case_id, a.complaint_date, a.region, a.province, a.store_name, a.shop_type,
       a.product_code, a.lot, a.product_name, a.product_type AS qa_product_type, a.brand, a.product_subtype,
       a.product_series, a.product_grade, a.product_line, a.problem, a.problem_type, a.action_details,
       a.corrective_action, a.person_in_charge,
       b.case_id AS qc_case_id, b.qc_number, b.status AS qc_status, b.inspection_date,
       b.t1_clarity, b.t2_color, b.t3_viscosity, b.t4_density, b.t5_hide_power, b.t6_ph, b.t7_gloss,
       b.t8_adhesion, b.t9_performance, b.d2_1_color_upper, b.d2_2_color_lower, b.d2_3_color_upper_approved,
       b.d2_4_color_lower_approved, b.remarks AS qc_remarks, b.note AS qc_note,
       CASE WHEN b.product_code IS NULL THEN 'No QC Data'
            WHEN b.status = 'ไม่ผ่าน' THEN '🔴 High Risk'
            WHEN b.status = 'ผ่าน' THEN '🟡 Investigate'
            ELSE 'Unknown' END AS risk_flag
FROM qa_complaints AS a
LEFT JOIN qc_inspections AS b ON a.product_code = b.product_code AND a.lot = b.lot
WHERE a.product_code IS NOT NULL AND a.lot IS NOT NULL
