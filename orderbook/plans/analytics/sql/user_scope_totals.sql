-- uses: active_orders, order_year_amounts
SELECT
    user_id,
    count(DISTINCT structure_id) AS n_structures,
    count(order_id) AS n_orders,
    sum(scheduled) AS scheduled,
    sum(invoiced) AS invoiced,
    sum(paid) AS paid
FROM (SELECT DISTINCT * FROM user_structures WHERE user_id IS NOT NULL)
LEFT JOIN active_orders USING (structure_id)
LEFT JOIN order_year_amounts USING (order_id)
GROUP BY user_id
