SELECT
    l.line_id,
    l.amount,
    count(c.line_id) AS n_credits,
    coalesce(sum(c.amount), 0)::DECIMAL(38, 2) AS credit_amount,
    (l.amount + coalesce(sum(c.amount), 0))::DECIMAL(38, 2) AS net_amount
FROM billing_lines l
LEFT JOIN billing_lines c ON c.source_line_id = l.line_id
GROUP BY l.line_id, l.amount
