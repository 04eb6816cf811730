SELECT
    doc_id,
    status_id,
    (SELECT label FROM code_lists WHERE kind = 'constant' AND entry_id = status_id) AS status_label
FROM billing_docs
