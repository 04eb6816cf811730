SELECT doc_id AS order_id, * EXCLUDE (doc_id)
FROM billing_docs
WHERE doc_type = 1400002 AND status_id NOT IN (1400029, 1405149)
