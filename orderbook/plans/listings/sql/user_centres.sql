SELECT structure_id, count(DISTINCT doc_id) AS n_documents
FROM user_structures
LEFT JOIN billing_docs USING (structure_id)
WHERE user_id = 501 AND structure_id IS NOT NULL
GROUP BY structure_id
