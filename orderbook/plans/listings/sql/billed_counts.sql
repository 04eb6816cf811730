SELECT order_line_id, count(*) AS n_instalments, count(*) FILTER (invoice_line_id IS NOT NULL) AS n_billed
FROM instalments
GROUP BY order_line_id
