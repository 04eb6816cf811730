SELECT instalment_id, order_line_id, invoice_line_id, amount
FROM instalments
WHERE due_ts IS NULL AND invoice_line_id IS NOT NULL
