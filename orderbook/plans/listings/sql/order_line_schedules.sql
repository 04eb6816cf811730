SELECT l.line_id AS order_line_id, doc_id AS order_id, l.amount, coalesce(sum(i.amount), 0) AS scheduled
FROM billing_lines l
JOIN billing_docs USING (doc_id)
LEFT JOIN instalments i ON i.order_line_id = l.line_id
WHERE doc_type = 1400002
GROUP BY ALL
