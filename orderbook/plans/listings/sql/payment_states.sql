SELECT
    doc_id AS invoice_id,
    CASE sign(paid_amount::DECIMAL(38, 2) - total_amount)
        WHEN 0 THEN 'settled'
        WHEN 1 THEN 'overpaid'
        WHEN -1 THEN if(paid_amount = 0, 'unpaid', 'part paid')
        ELSE 'unknown'
    END AS state
FROM billing_docs
WHERE doc_type = 1400004
