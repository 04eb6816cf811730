-- uses: resolve_party
SELECT
    d.doc_id AS order_id,
    c.category AS customer_category,
    c.registration_no AS customer_registration_no,
    c.name AS customer_name,
    if(c.party_id = p.party_id, 'Non', 'Oui') AS third_party_payer,
    p.category AS payer_category,
    p.registration_no AS payer_registration_no,
    p.name AS payer_name
FROM billing_docs d
JOIN resolve_party c ON c.party_id = d.customer_id
JOIN resolve_party p ON p.party_id = d.payer_id
WHERE d.doc_type = 1400002
