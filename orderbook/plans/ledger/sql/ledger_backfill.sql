-- uses: ledger_rows
SELECT fiscal_year, order_id, invoice_line_id, scheduled, invoiced, paid FROM ledger_rows
