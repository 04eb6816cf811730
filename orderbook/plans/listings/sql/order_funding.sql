SELECT doc_id AS order_id, customer_id, payer_id, if(payer_id <> customer_id, 'Oui', 'Non') AS third_party_payer
FROM billing_docs
WHERE doc_type = 1400002
