-- uses: field_row_combinations
SELECT order_id, start_ts, end_ts, contract_amount, activity_domain FROM field_row_combinations
