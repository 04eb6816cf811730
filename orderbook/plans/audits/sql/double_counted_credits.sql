-- uses: ledger_rows
WITH in_ledger AS (
    SELECT invoice_line_id, min(fiscal_year) AS first_year FROM ledger_rows GROUP BY ALL
)
SELECT l.line_id, l.amount, own.first_year, l.source_line_id, credited.first_year AS source_first_year
FROM billing_lines l
JOIN in_ledger own ON own.invoice_line_id = l.line_id
JOIN in_ledger credited ON credited.invoice_line_id = l.source_line_id
