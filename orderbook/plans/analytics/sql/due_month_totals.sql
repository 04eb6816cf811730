-- uses: live_instalments
SELECT
    structure_id,
    date_trunc('month', due_ts)::DATE AS month_start,
    count(*) AS n_instalments,
    coalesce(sum(amount), 0) AS scheduled,
    coalesce(sum(amount) FILTER (invoice_line_id IS NULL), 0) AS unbilled
FROM live_instalments
WHERE due_ts IS NOT NULL
GROUP BY ALL
