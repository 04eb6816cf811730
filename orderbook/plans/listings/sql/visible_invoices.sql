SELECT doc_id AS invoice_id, structure_id, total_amount
FROM billing_docs
WHERE doc_type = 1400004 AND structure_id IN (SELECT structure_id FROM user_structures WHERE user_id = 501)
