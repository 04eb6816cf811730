-- uses: training_periods, live_orders, order_parties
SELECT
    d.doc_id AS order_id,
    CASE
        WHEN d.doc_id NOT IN (SELECT order_id FROM live_orders) THEN 'not_live'
        WHEN d.disabled IS DISTINCT FROM 0 THEN 'disabled'
        WHEN d.product_id IS NULL OR d.product_id NOT IN (SELECT product_id FROM products) THEN 'no_product'
        WHEN d.doc_id NOT IN (SELECT order_id FROM order_parties) THEN 'no_party'
        WHEN p.start_ts IS NULL OR p.end_ts IS NULL THEN 'no_dates'
        WHEN year(p.start_ts) > 2024 OR year(p.end_ts) < 2024 THEN 'other_year'
        ELSE 'reported'
    END AS outcome
FROM billing_docs d
LEFT JOIN training_periods p ON p.order_id = d.doc_id
WHERE d.doc_type = 1400002
