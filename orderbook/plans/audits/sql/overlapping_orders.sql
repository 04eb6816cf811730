-- uses: live_orders, training_periods
WITH dated AS (
    SELECT order_id, customer_id, product_id, start_ts::DATE AS first_day, end_ts::DATE AS last_day
    FROM live_orders
    JOIN training_periods USING (order_id)
    WHERE first_day <= last_day
)
SELECT a.order_id, customer_id, product_id, count(*) AS n_overlaps, min(b.order_id) AS other_order_id
FROM dated a
JOIN dated b USING (customer_id, product_id)
WHERE a.order_id <> b.order_id AND a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY ALL
