SELECT *, if(bool_or(month_start IS NULL) OVER line, NULL, min(month_start) OVER line) AS first_month
FROM (
    SELECT order_line_id, date_trunc('month', due_ts)::DATE AS month_start, coalesce(sum(amount), 0) AS amount
    FROM instalments
    GROUP BY ALL
)
WINDOW line AS (PARTITION BY order_line_id)
