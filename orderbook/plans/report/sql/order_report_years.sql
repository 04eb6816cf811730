-- uses: live_orders, scope_structures, product_hierarchy, field_row_combinations, ledger_rows
-- uses: order_headers, order_parties, enrolment_count, first_action
-- Every year, link and combination of field rows meets every ledger row, and the repeats are summed.
WITH summed AS (
    SELECT y.fiscal_year, p.*, f.*, sum(scheduled) AS scheduled, sum(invoiced) AS invoiced, sum(paid) AS paid
    FROM live_orders o
    JOIN product_hierarchy p ON p.product_id = o.product_id
    JOIN field_row_combinations f ON f.order_id = o.order_id
    JOIN generate_series(2021, 2024) y (fiscal_year) ON y.fiscal_year BETWEEN year(f.start_ts) AND year(f.end_ts)
    LEFT JOIN ledger_rows l ON l.order_id = o.order_id AND l.fiscal_year = y.fiscal_year
    WHERE o.disabled = 0 AND o.order_id IN (SELECT order_id FROM scope_structures)
    GROUP BY ALL
)
SELECT
    structure_code, fiscal_year::VARCHAR AS report_year,
    family_code, family_label, subfamily_code, subfamily_label, product_code, theme_code, theme_label,
    action_ref, action_label, action_mode, site_code, site_label, enrolment_count,
    order_ref, version, subject, status_label, internal_ref, external_ref, author_name, start_ts, end_ts,
    customer_category, customer_registration_no, customer_name, third_party_payer,
    payer_category, payer_registration_no, payer_name,
    contract_amount, activity_domain, total_amount, scheduled, invoiced, paid
FROM summed
JOIN order_headers USING (order_id)
JOIN order_parties USING (order_id)
JOIN enrolment_count USING (order_id)
LEFT JOIN first_action USING (order_id)
ORDER BY fiscal_year, product_code NULLS FIRST, order_ref NULLS FIRST
