SELECT doc_id, code AS structure_code
FROM billing_docs
LEFT JOIN code_lists ON kind = 'structure' AND entry_id = structure_id
