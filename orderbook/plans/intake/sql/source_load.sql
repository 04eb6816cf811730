-- One row per distinct row of each table, with its number of copies.
WITH distinct_rows(table_name, first_column, copies) AS (
    SELECT 'billing_docs', doc_id, n FROM (SELECT *, count(*) AS n FROM billing_docs GROUP BY ALL)
    UNION ALL SELECT 'billing_lines', line_id, n FROM (SELECT *, count(*) AS n FROM billing_lines GROUP BY ALL)
    UNION ALL SELECT 'instalments', instalment_id, n FROM (SELECT *, count(*) AS n FROM instalments GROUP BY ALL)
    UNION ALL SELECT 'custom_fields', entity_id, n FROM (SELECT *, count(*) AS n FROM custom_fields GROUP BY ALL)
    UNION ALL SELECT 'action_links', doc_id, n FROM (SELECT *, count(*) AS n FROM action_links GROUP BY ALL)
    UNION ALL SELECT 'enrolment_links', doc_id, n FROM (SELECT *, count(*) AS n FROM enrolment_links GROUP BY ALL)
    UNION ALL SELECT 'parties', party_id, n FROM (SELECT *, count(*) AS n FROM parties GROUP BY ALL)
    UNION ALL SELECT 'training_actions', action_id, n FROM (SELECT *, count(*) AS n FROM training_actions GROUP BY ALL)
    UNION ALL SELECT 'products', product_id, n FROM (SELECT *, count(*) AS n FROM products GROUP BY ALL)
    UNION ALL SELECT 'product_families', product_id, n FROM (SELECT *, count(*) AS n FROM product_families GROUP BY ALL)
    UNION ALL SELECT 'code_lists', entry_id, n FROM (SELECT *, count(*) AS n FROM code_lists GROUP BY ALL)
    UNION ALL SELECT 'user_structures', user_id, n FROM (SELECT *, count(*) AS n FROM user_structures GROUP BY ALL)
)
SELECT
    table_name,
    sum(copies)::BIGINT AS n_rows,
    sum(if(first_column IS NULL, copies, 0))::BIGINT AS n_null_ids,
    (sum(copies) - count(*))::BIGINT AS n_repeats
FROM distinct_rows
GROUP BY table_name
