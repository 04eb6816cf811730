-- uses: active_orders, order_year_amounts
SELECT
    o.order_id, o.structure_id, d.product_id, f.parent_id AS family_id, m.subfamily_id, o.total_amount,
    a.scheduled, a.invoiced, a.paid
FROM active_orders o
JOIN billing_docs d ON d.doc_id = o.order_id
LEFT JOIN (SELECT product_id, min(family_id) AS subfamily_id FROM product_families WHERE is_main = 1 GROUP BY ALL) m
    ON m.product_id = d.product_id
LEFT JOIN code_lists f ON f.kind = 'family' AND f.entry_id = m.subfamily_id
LEFT JOIN order_year_amounts a ON a.order_id = o.order_id
