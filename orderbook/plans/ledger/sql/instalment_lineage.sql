-- uses: live_instalments
SELECT i.instalment_id, i.order_id, d.doc_id AS invoice_id, l.line_id AS invoice_line_id, i.amount
FROM live_instalments i
LEFT JOIN billing_lines l ON l.line_id = i.invoice_line_id
LEFT JOIN billing_docs d ON d.doc_id = l.doc_id
WHERE i.fiscal_year = 2024 AND coalesce(d.doc_type, 1400004) IN (1400004, 1400049)
