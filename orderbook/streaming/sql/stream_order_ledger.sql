-- uses: order_year_ledger
SELECT * FROM order_year_ledger
