-- uses: invoice_due_dates
SELECT doc_id AS invoice_id, paid_amount < total_amount AS short_paid
FROM billing_docs
JOIN invoice_due_dates USING (doc_id)
WHERE doc_type = 1400004 AND total_amount > 0 AND paid_amount IS NOT NULL AND year(due_ts) = 2024
