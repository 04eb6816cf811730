SELECT
    i.instalment_id,
    i.invoice_line_id,
    l.doc_id AS invoice_id,
    i.due_ts,
    i.amount AS instalment_amount,
    l.amount AS line_amount
FROM instalments i
JOIN billing_lines l ON l.line_id = i.invoice_line_id
