-- uses: lines_per_document
SELECT doc_id AS invoice_id, total_amount, paid_amount, n_lines
FROM billing_docs
LEFT JOIN lines_per_document USING (doc_id)
WHERE doc_type = 1400004
