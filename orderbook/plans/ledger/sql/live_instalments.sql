-- uses: live_orders, instalment_fiscal_year
SELECT i.*, y.fiscal_year, o.order_id, o.structure_id, o.customer_id
FROM live_orders o
JOIN billing_lines l ON l.doc_id = o.order_id
JOIN instalments i ON i.order_line_id = l.line_id
JOIN instalment_fiscal_year y USING (instalment_id)
