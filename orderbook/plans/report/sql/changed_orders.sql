-- Over two editions of the centres' reports, report_before and report_after. Values are compared, not hashes.
WITH editions AS (
    SELECT -1 AS sign, * FROM report_before UNION ALL BY NAME SELECT 1 AS sign, * FROM report_after
),
sectioned AS (
    SELECT
        structure_id, order_id, sign,
        json_array(structure_code) AS centre,
        json_array(family_code, family_label, subfamily_code, subfamily_label) AS families,
        json_array(product_code, theme_code, theme_label) AS product,
        json_array(action_ref, action_label, action_mode, site_code, site_label) AS action,
        json_array(enrolment_count) AS enrolments,
        json_array(order_ref, version, subject, status_label, internal_ref, external_ref, author_name, total_amount)
            AS header,
        json_array(start_ts, end_ts) AS period,
        json_array(
            customer_category, customer_registration_no, customer_name, third_party_payer,
            payer_category, payer_registration_no, payer_name
        ) AS parties,
        json_array(contract_amount, activity_domain) AS contract,
        json_array(scheduled::VARCHAR, invoiced::VARCHAR, paid::VARCHAR) AS amounts
    FROM editions
),
differing AS (
    SELECT * EXCLUDE (sign), sum(sign) AS balance FROM sectioned GROUP BY ALL HAVING balance <> 0
),
totals AS (
    SELECT
        structure_id, order_id,
        count(*) FILTER (sign < 0) AS rows_before,
        count(*) FILTER (sign > 0) AS rows_after,
        coalesce(sum(if(sign > 0, scheduled, -scheduled)), 0)::DECIMAL(38, 6) AS scheduled_change,
        coalesce(sum(if(sign > 0, invoiced, -invoiced)), 0)::DECIMAL(38, 6) AS invoiced_change,
        coalesce(sum(if(sign > 0, paid, -paid)), 0)::DECIMAL(38, 6) AS paid_change
    FROM editions
    SEMI JOIN differing USING (structure_id, order_id)
    GROUP BY ALL
),
shifted AS (
    SELECT DISTINCT structure_id, order_id, section
    FROM (UNPIVOT sectioned ON COLUMNS(* EXCLUDE (structure_id, order_id, sign)) INTO NAME section VALUE content)
    JOIN totals USING (structure_id, order_id)
    GROUP BY structure_id, order_id, section, content
    HAVING sum(if(sign > 0, rows_before, -rows_after)) <> 0
),
named AS (
    SELECT structure_id, order_id, string_agg(section, ',' ORDER BY list_position(
        ['centre', 'families', 'product', 'action', 'enrolments', 'header', 'period', 'parties', 'contract', 'amounts'],
        section
    )) AS listed
    FROM shifted
    GROUP BY structure_id, order_id
)
SELECT
    structure_id, order_id,
    CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'restated' END AS change,
    if(change = 'restated', coalesce(listed, ''), NULL) AS sections,
    rows_before, rows_after, scheduled_change, invoiced_change, paid_change
FROM totals
LEFT JOIN named USING (structure_id, order_id)
