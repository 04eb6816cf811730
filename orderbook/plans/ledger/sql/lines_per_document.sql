SELECT doc_id, count(*) AS n_lines FROM billing_lines GROUP BY doc_id
