-- uses: live_instalments
SELECT *, row_number() OVER (PARTITION BY structure_id ORDER BY backlog DESC, order_id) AS backlog_rank
FROM (
    SELECT
        order_id,
        structure_id,
        count(*) AS n_instalments,
        coalesce(sum(amount), 0) AS backlog,
        max(DATE '2025-06-30' - due_ts::DATE)::INT AS days_overdue
    FROM live_instalments
    WHERE invoice_line_id IS NULL AND due_ts < TIMESTAMP '2025-07-01'
    GROUP BY ALL
)
