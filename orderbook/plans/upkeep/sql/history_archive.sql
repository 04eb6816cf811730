-- uses: live_instalments, custom_fields_typed
-- Every document, line and instalment is a node, and the lowest name spreads along the ties.
WITH RECURSIVE nodes(node) AS (
    SELECT 'd' || doc_id FROM billing_docs
    UNION ALL SELECT 'l' || line_id FROM billing_lines
    UNION ALL SELECT 'i' || instalment_id FROM instalments
),
pointers(origin, node) AS (
    SELECT 'l' || line_id, unnest(['d' || doc_id, 'l' || source_line_id]) FROM billing_lines
    UNION ALL SELECT 'i' || instalment_id, unnest(['l' || order_line_id, 'l' || invoice_line_id]) FROM instalments
),
ties AS MATERIALIZED (
    SELECT unnest([origin, node]) AS here, unnest([node, origin]) AS there FROM pointers JOIN nodes USING (node)
),
members(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT t.there, min(fresh.label)
    FROM members fresh
    JOIN ties t ON t.here = fresh.node
    JOIN recurring.members known ON known.node = t.there
    WHERE fresh.label < known.label
    GROUP BY t.there
),
dates(node, moment) AS (
    SELECT 'i' || instalment_id, due_ts FROM instalments
    UNION ALL SELECT 'd' || entity_id, ts_value FROM custom_fields_typed
),
pending(node) AS (
    SELECT 'i' || instalment_id FROM instalments WHERE due_ts IS NULL
    UNION ALL SELECT 'i' || instalment_id FROM live_instalments WHERE invoice_line_id IS NULL
    UNION ALL SELECT 'd' || doc_id FROM billing_docs
        WHERE doc_type = 1400004 AND coalesce(total_amount, 0) > coalesce(paid_amount, 0)
),
archived AS (
    SELECT node FROM members WHERE label IN (
        SELECT label FROM members JOIN dates USING (node) GROUP BY label HAVING year(max(moment)) < 2024
        EXCEPT SELECT label FROM members JOIN pending USING (node)
    )
),
all_rows(table_name, id, node) AS (
    SELECT 'billing_docs', doc_id, 'd' || doc_id FROM billing_docs
    UNION ALL SELECT 'billing_lines', line_id, 'l' || line_id FROM billing_lines
    UNION ALL SELECT 'instalments', instalment_id, 'i' || instalment_id FROM instalments
    UNION ALL SELECT 'custom_fields', entity_id, 'd' || entity_id FROM custom_fields
    UNION ALL SELECT 'action_links', doc_id, 'd' || doc_id FROM action_links
    UNION ALL SELECT 'enrolment_links', doc_id, 'd' || doc_id FROM enrolment_links
),
counts AS (
    SELECT if(a.node IS NULL, 'working', 'archive') AS store, table_name, count(*) AS n_rows, sum(id) AS id_sum
    FROM all_rows r
    LEFT JOIN archived a ON a.node = r.node
    GROUP BY ALL
),
stored_tables AS (
    SELECT store, unnest([
        'billing_docs', 'billing_lines', 'instalments', 'custom_fields', 'action_links', 'enrolment_links'
    ]) AS table_name
    FROM (VALUES ('archive'), ('working')) stores(store)
)
SELECT store, table_name, coalesce(n_rows, 0) AS n_rows, coalesce(id_sum, 0)::DECIMAL(38, 0) AS id_sum
FROM stored_tables
LEFT JOIN counts USING (store, table_name)
