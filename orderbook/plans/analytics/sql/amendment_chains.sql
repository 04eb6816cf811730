WITH RECURSIVE lines_of_orders AS (
    SELECT l.* FROM billing_lines l JOIN billing_docs d USING (doc_id) WHERE d.doc_type = 1400002
),
links AS (
    SELECT DISTINCT unnest([a.doc_id, b.doc_id]) AS here, unnest([b.doc_id, a.doc_id]) AS there
    FROM lines_of_orders a
    JOIN lines_of_orders b ON b.line_id = a.source_line_id AND b.doc_id <> a.doc_id
),
reachable(doc_id, here) AS (
    SELECT here, here FROM links
    UNION
    SELECT r.doc_id, l.there FROM reachable r JOIN links l USING (here)
)
SELECT
    first(doc_id ORDER BY version NULLS FIRST, doc_id) AS first_order_id,
    last(doc_id ORDER BY version NULLS FIRST, doc_id) AS last_order_id,
    count(*) AS n_orders,
    count(*) FILTER (status_id NOT IN (1400029, 1405149)) AS n_live,
    last(total_amount ORDER BY version NULLS FIRST, doc_id)::DECIMAL(38, 2)
        - first(total_amount ORDER BY version NULLS FIRST, doc_id) AS total_change
FROM (SELECT doc_id, min(here) AS chain FROM reachable GROUP BY doc_id)
JOIN billing_docs USING (doc_id)
GROUP BY chain
