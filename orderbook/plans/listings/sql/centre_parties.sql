SELECT DISTINCT structure_id, party_id
FROM billing_docs UNPIVOT (party_id FOR role IN (author_id, customer_id, payer_id))
