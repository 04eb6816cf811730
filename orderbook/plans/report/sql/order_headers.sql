SELECT
    d.doc_id AS order_id,
    centre.code AS structure_code,
    d.ref AS order_ref,
    d.version,
    d.subject,
    status.label AS status_label,
    d.internal_ref,
    d.external_ref,
    author.person_name AS author_name,
    d.total_amount
FROM billing_docs d
LEFT JOIN code_lists centre ON centre.kind = 'structure' AND centre.entry_id = d.structure_id
LEFT JOIN code_lists status ON status.kind = 'constant' AND status.entry_id = d.status_id
LEFT JOIN parties author ON author.party_id = d.author_id
WHERE d.doc_type = 1400002
