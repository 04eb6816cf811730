-- uses: payment_states
SELECT invoice_id, payer_id, total_amount, paid_amount
FROM payment_states
JOIN billing_docs ON doc_id = invoice_id
WHERE state IN ('overpaid', 'part paid')
