SELECT d.doc_id AS order_id, count(a.doc_id) AS n_links
FROM billing_docs d
LEFT JOIN action_links a ON a.doc_id = d.doc_id
WHERE d.doc_type = 1400002
GROUP BY d.doc_id
