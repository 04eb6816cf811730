-- uses: live_orders
SELECT
    customer_id,
    count(*) AS n_orders,
    coalesce(sum(total_amount), 0) AS ordered,
    avg(if(payer_id <> customer_id, 1, 0)) AS funded_share
FROM live_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
