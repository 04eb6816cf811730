WITH own_docs AS (FROM billing_docs WHERE structure_id IS NOT NULL),
own_lines AS (SELECT structure_id, line_id FROM billing_lines JOIN own_docs USING (doc_id)),
kept_instalments AS (
    SELECT structure_id, i.* FROM instalments i JOIN own_lines ON line_id = order_line_id
    UNION
    SELECT structure_id, i.* FROM instalments i JOIN own_lines ON line_id = invoice_line_id
),
kept_lines AS (
    SELECT structure_id, line_id, doc_id
    FROM billing_lines
    JOIN (
        FROM own_lines
        UNION SELECT structure_id, unnest([order_line_id, invoice_line_id]) FROM kept_instalments
        UNION SELECT structure_id, l.line_id FROM billing_lines l JOIN own_lines o ON o.line_id = l.source_line_id
    ) USING (line_id)
),
kept(structure_id, table_name, id) AS (
    SELECT structure_id, 'billing_docs', doc_id FROM own_docs
    UNION SELECT l.structure_id, 'billing_docs', doc_id FROM kept_lines l JOIN billing_docs USING (doc_id)
    UNION SELECT structure_id, 'training_actions', action_id
        FROM own_docs JOIN action_links USING (doc_id) JOIN training_actions USING (action_id)
    UNION SELECT structure_id, 'parties', party_id
        FROM (SELECT structure_id, unnest([author_id, customer_id, payer_id]) AS party_id FROM own_docs)
        JOIN parties USING (party_id)
    UNION ALL SELECT structure_id, 'billing_lines', line_id FROM kept_lines
    UNION ALL SELECT structure_id, 'instalments', instalment_id FROM kept_instalments
    UNION ALL SELECT structure_id, 'custom_fields', doc_id FROM own_docs JOIN custom_fields ON entity_id = doc_id
    UNION ALL SELECT structure_id, 'action_links', doc_id FROM own_docs JOIN action_links USING (doc_id)
    UNION ALL SELECT structure_id, 'enrolment_links', doc_id FROM own_docs JOIN enrolment_links USING (doc_id)
),
split_tables AS (
    SELECT DISTINCT structure_id, unnest([
        'billing_docs', 'billing_lines', 'instalments', 'custom_fields',
        'action_links', 'enrolment_links', 'parties', 'training_actions'
    ]) AS table_name
    FROM own_docs
)
SELECT structure_id, table_name, count(id) AS n_rows, coalesce(sum(id), 0)::DECIMAL(38, 0) AS id_sum
FROM split_tables
LEFT JOIN kept USING (structure_id, table_name)
GROUP BY ALL
