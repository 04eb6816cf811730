-- uses: due_month_totals
WITH calendar AS (
    SELECT DISTINCT structure_id, make_date(2024, unnest(range(1, 13)), 1) AS month_start
    FROM due_month_totals t
    WHERE year(t.month_start) = 2024
)
SELECT
    c.structure_id,
    c.month_start,
    coalesce(t.n_instalments, 0) AS n_instalments,
    coalesce(t.scheduled, 0) AS scheduled,
    coalesce(t.unbilled, 0) AS unbilled,
    sum(coalesce(t.scheduled, 0)) OVER (PARTITION BY c.structure_id ORDER BY c.month_start) AS scheduled_to_date
FROM calendar c
LEFT JOIN due_month_totals t ON t.structure_id IS NOT DISTINCT FROM c.structure_id AND t.month_start = c.month_start
