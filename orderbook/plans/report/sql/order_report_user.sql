-- uses: report_descriptions, order_year_amounts, scope_structures
SELECT
    r.* EXCLUDE (structure_id, order_id, n_merged),
    a.scheduled * n_merged AS scheduled,
    a.invoiced * n_merged AS invoiced,
    a.paid * n_merged AS paid
FROM report_descriptions r
LEFT JOIN order_year_amounts a ON a.order_id = r.order_id
WHERE r.order_id IN (SELECT order_id FROM scope_structures)
ORDER BY product_code NULLS FIRST, order_ref NULLS FIRST
