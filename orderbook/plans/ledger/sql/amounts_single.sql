-- uses: order_year_ledger, single_instalment_lines
SELECT * FROM order_year_ledger SEMI JOIN single_instalment_lines USING (invoice_line_id)
