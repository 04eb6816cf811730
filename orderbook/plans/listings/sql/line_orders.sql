SELECT line_id, doc_id, if(doc_type = 1400002, ref, NULL) AS order_ref
FROM billing_lines
LEFT JOIN billing_docs USING (doc_id)
