-- uses: order_year_amounts
WITH RECURSIVE subtree(top_id, member_id) AS (
    SELECT entry_id, entry_id FROM code_lists WHERE kind = 'family'
    UNION
    SELECT s.top_id, c.entry_id FROM subtree s JOIN code_lists c ON c.kind = 'family' AND c.parent_id = s.member_id
),
orders_under AS (
    SELECT DISTINCT s.top_id, a.*
    FROM subtree s
    JOIN product_families link ON link.family_id = s.member_id
    JOIN billing_docs d USING (product_id)
    JOIN order_year_amounts a ON a.order_id = d.doc_id
)
SELECT
    top_id AS family_id,
    n_families,
    count(order_id) AS n_orders,
    sum(scheduled) AS scheduled,
    sum(invoiced) AS invoiced,
    sum(paid) AS paid
FROM (SELECT top_id, count(*) AS n_families FROM subtree GROUP BY top_id)
LEFT JOIN orders_under USING (top_id)
GROUP BY ALL
