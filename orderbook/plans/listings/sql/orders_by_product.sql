SELECT code AS product_code, ref AS order_ref, doc_id AS order_id
FROM billing_docs
LEFT JOIN products USING (product_id)
WHERE doc_type = 1400002
ORDER BY ALL NULLS FIRST
