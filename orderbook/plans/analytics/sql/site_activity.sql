-- uses: active_orders, first_action, enrolment_count, order_year_amounts
SELECT
    site_code,
    action_mode,
    count(*) AS n_orders,
    count(DISTINCT action_id) AS n_actions,
    sum(e.enrolment_count)::BIGINT AS enrolments,
    sum(a.invoiced) AS invoiced,
    sum(a.invoiced)::DOUBLE / nullif(sum(e.enrolment_count), 0) AS invoiced_per_enrolment
FROM active_orders
JOIN enrolment_count e USING (order_id)
LEFT JOIN first_action USING (order_id)
LEFT JOIN order_year_amounts a USING (order_id)
GROUP BY site_code, action_mode
