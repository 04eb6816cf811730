-- uses: live_instalments
SELECT
    s.*,
    coalesce(n_live, 0) AS n_live,
    coalesce(live_amount, 0) AS live_amount,
    l.invoice_line_id IS NULL AS stranded
FROM (
    SELECT i.invoice_line_id, count(*) AS n_superseded, coalesce(sum(i.amount), 0) AS superseded_amount
    FROM instalments i
    JOIN billing_lines ON line_id = i.order_line_id
    JOIN billing_docs d USING (doc_id)
    WHERE d.doc_type = 1400002 AND d.status_id = 1400029 AND i.invoice_line_id IS NOT NULL
    GROUP BY ALL
) s
LEFT JOIN (SELECT invoice_line_id, count(*) AS n_live, sum(amount) AS live_amount FROM live_instalments GROUP BY ALL) l
    ON l.invoice_line_id = s.invoice_line_id
