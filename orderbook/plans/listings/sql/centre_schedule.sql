-- uses: live_instalments
SELECT instalment_id, order_id, due_ts, amount FROM live_instalments WHERE fiscal_year = 2024 AND structure_id = 28567
