-- uses: order_year_ledger
SELECT * FROM order_year_ledger WHERE invoice_line_id IS NULL
