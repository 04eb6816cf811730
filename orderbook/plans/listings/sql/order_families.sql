SELECT doc_id AS order_id, family_id, label AS family_label, is_main
FROM billing_docs
LEFT JOIN product_families USING (product_id)
LEFT JOIN code_lists ON kind = 'family' AND entry_id = family_id
WHERE doc_type = 1400002
