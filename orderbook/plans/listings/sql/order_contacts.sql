SELECT
    doc_id AS order_id,
    (SELECT person_name FROM parties WHERE party_id = author_id) AS author_person,
    (SELECT person_name FROM parties WHERE party_id = customer_id) AS customer_person,
    (SELECT person_name FROM parties WHERE party_id = payer_id) AS payer_person
FROM billing_docs
WHERE doc_type = 1400002
