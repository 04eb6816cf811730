-- uses: live_orders
SELECT
    enrolment_id,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT payer_id) AS n_payers,
    min(order_id) AS first_order_id
FROM enrolment_links
JOIN live_orders ON order_id = doc_id
WHERE enrolment_id IS NOT NULL
GROUP BY enrolment_id
HAVING n_orders > 1
