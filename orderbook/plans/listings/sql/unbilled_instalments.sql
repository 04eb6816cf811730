SELECT
    instalment_id,
    invoice_line_id,
    amount::DECIMAL(38, 6) AS scheduled,
    0::DECIMAL(38, 6) AS invoiced,
    0::DECIMAL(38, 6) AS paid
FROM instalments
WHERE invoice_line_id IS NULL
