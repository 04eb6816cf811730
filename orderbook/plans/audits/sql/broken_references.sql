WITH constants AS (
    SELECT entry_id FROM code_lists WHERE kind = 'constant'
),
links(reference_name, id, found) AS (
    SELECT 'billing_lines.doc_id', doc_id, doc_id IN (SELECT doc_id FROM billing_docs) FROM billing_lines
    UNION ALL
    SELECT 'custom_fields.entity_id', entity_id, entity_id IN (SELECT doc_id FROM billing_docs) FROM custom_fields
    UNION ALL
    SELECT 'action_links.doc_id', doc_id, doc_id IN (SELECT doc_id FROM billing_docs) FROM action_links
    UNION ALL
    SELECT 'enrolment_links.doc_id', doc_id, doc_id IN (SELECT doc_id FROM billing_docs) FROM enrolment_links
    UNION ALL
    SELECT 'billing_lines.source_line_id', source_line_id, source_line_id IN (SELECT line_id FROM billing_lines)
    FROM billing_lines
    UNION ALL
    SELECT 'instalments.' || link, id, id IN (SELECT line_id FROM billing_lines)
    FROM instalments UNPIVOT INCLUDE NULLS (id FOR link IN (order_line_id, invoice_line_id))
    UNION ALL
    SELECT 'billing_docs.' || link, id, id IN (SELECT party_id FROM parties)
    FROM billing_docs UNPIVOT INCLUDE NULLS (id FOR link IN (customer_id, payer_id, author_id))
    UNION ALL
    SELECT 'billing_docs.product_id', product_id, product_id IN (SELECT product_id FROM products) FROM billing_docs
    UNION ALL
    SELECT 'action_links.action_id', action_id, action_id IN (SELECT action_id FROM training_actions) FROM action_links
    UNION ALL
    SELECT 'billing_docs.status_id', status_id, status_id IN (FROM constants) FROM billing_docs
    UNION ALL
    SELECT 'parties.category_id', category_id, category_id IN (FROM constants) FROM parties
    UNION ALL
    SELECT 'products.theme_id', theme_id, theme_id IN (FROM constants) FROM products
    UNION ALL
    SELECT 'training_actions.status_id', status_id, status_id IN (FROM constants) FROM training_actions
    UNION ALL
    SELECT 'billing_docs.structure_id', structure_id,
        structure_id IN (SELECT entry_id FROM code_lists WHERE kind = 'structure')
    FROM billing_docs
    UNION ALL
    SELECT 'training_actions.site_id', site_id, site_id IN (SELECT entry_id FROM code_lists WHERE kind = 'site')
    FROM training_actions
    UNION ALL
    SELECT 'product_families.family_id', family_id, family_id IN (SELECT entry_id FROM code_lists WHERE kind = 'family')
    FROM product_families
)
SELECT
    reference_name,
    count(*) AS n_rows,
    count(*) - count(id) AS n_null,
    count(id) FILTER (NOT found) AS n_dangling,
    count(DISTINCT id) FILTER (NOT found) AS n_missing_ids
FROM links
GROUP BY reference_name
