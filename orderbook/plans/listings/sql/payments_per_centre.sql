SELECT structure_id, sum(total_amount) AS total_amount, sum(paid_amount) AS paid_amount
FROM billing_docs
WHERE doc_type = 1400004
GROUP BY structure_id
