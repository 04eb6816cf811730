SELECT doc_id AS invoice_id, ref AS invoice_ref, total_amount::DECIMAL(38, 2) - paid_amount AS balance
FROM billing_docs
WHERE doc_type = 1400004
