SELECT doc_id AS order_id, code AS product_code, customer_id, payer_id
FROM billing_docs
JOIN products USING (product_id)
WHERE doc_type = 1400002 AND customer_id IN (SELECT party_id FROM parties)
    AND payer_id IN (SELECT party_id FROM parties)
