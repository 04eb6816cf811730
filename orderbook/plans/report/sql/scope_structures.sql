SELECT doc_id AS order_id, structure_id
FROM billing_docs
WHERE doc_type = 1400002 AND structure_id IN (SELECT structure_id FROM user_structures WHERE user_id = 501)
