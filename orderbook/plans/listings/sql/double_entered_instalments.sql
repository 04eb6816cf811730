SELECT order_line_id, due_ts::DATE AS due_date, amount, count(*) AS n_entries
FROM instalments
GROUP BY order_line_id, invoice_line_id, amount, start_ts, due_ts
HAVING n_entries > 1
