-- uses: training_periods
SELECT order_id, status_id = 1405149 AS abandoned
FROM billing_docs
JOIN training_periods ON order_id = doc_id
WHERE doc_type = 1400002 AND status_id <> 1400029 AND year(start_ts) = 2024
