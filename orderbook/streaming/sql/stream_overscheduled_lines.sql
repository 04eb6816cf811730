-- uses: live_instalments
SELECT
    i.order_line_id,
    i.order_id,
    l.amount AS line_amount,
    coalesce(sum(i.amount), 0) AS scheduled,
    coalesce(sum(i.amount), 0) - l.amount AS excess
FROM live_instalments i
JOIN billing_lines l ON l.line_id = i.order_line_id
GROUP BY i.order_line_id, i.order_id, l.amount
HAVING excess > 0
