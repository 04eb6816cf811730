-- uses: order_year_ledger, multi_instalment_lines
SELECT * FROM order_year_ledger SEMI JOIN multi_instalment_lines USING (invoice_line_id)
