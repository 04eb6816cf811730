-- uses: active_orders, product_hierarchy, field_row_combinations
-- uses: order_headers, order_parties, enrolment_count, first_action
-- The report's rows for all structures, without the year's amounts; n_merged multiplies those.
WITH merged AS (
    SELECT o.structure_id, p.*, f.*, count(*) AS n_merged
    FROM active_orders o
    JOIN billing_docs d ON d.doc_id = o.order_id
    JOIN product_hierarchy p ON p.product_id = d.product_id
    JOIN field_row_combinations f ON f.order_id = o.order_id
    WHERE year(f.start_ts) <= 2024 AND year(f.end_ts) >= 2024
    GROUP BY ALL
)
SELECT
    structure_id, order_id, n_merged,
    structure_code, '2024' AS report_year,
    family_code, family_label, subfamily_code, subfamily_label, product_code, theme_code, theme_label,
    action_ref, action_label, action_mode, site_code, site_label, enrolment_count,
    order_ref, version, subject, status_label, internal_ref, external_ref, author_name, start_ts, end_ts,
    customer_category, customer_registration_no, customer_name, third_party_payer,
    payer_category, payer_registration_no, payer_name,
    contract_amount, activity_domain, total_amount
FROM merged
JOIN order_headers USING (order_id)
JOIN order_parties USING (order_id)
JOIN enrolment_count USING (order_id)
LEFT JOIN first_action USING (order_id)
