-- uses: ledger_rows
SELECT order_id, invoice_line_id, scheduled, invoiced, paid FROM ledger_rows WHERE fiscal_year = 2024
