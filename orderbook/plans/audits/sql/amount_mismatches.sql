-- uses: live_orders
WITH checked(check_name, record_id, stated, n_details, detail_sum) AS (
    SELECT 'document', d.doc_id, d.total_amount, count(l.line_id), coalesce(sum(l.amount), 0)
    FROM billing_docs d
    LEFT JOIN billing_lines l ON l.doc_id = d.doc_id
    GROUP BY ALL
    UNION ALL
    SELECT 'order_line', l.line_id, l.amount, count(i.instalment_id), coalesce(sum(i.amount), 0)
    FROM live_orders o
    JOIN billing_lines l ON l.doc_id = o.order_id
    LEFT JOIN instalments i ON i.order_line_id = l.line_id
    GROUP BY ALL
)
SELECT *, stated - detail_sum AS difference FROM checked WHERE stated IS DISTINCT FROM detail_sum
