-- uses: due_month_totals
WITH calendar AS (
    SELECT DISTINCT structure_id, make_date(2024, unnest(range(1, 13)), 1) AS month_start
    FROM due_month_totals t
    WHERE year(t.month_start) < 2024 AND structure_id IS NOT NULL
)
SELECT structure_id, month_start, coalesce(scheduled, 0) AS actual
FROM calendar
LEFT JOIN due_month_totals USING (structure_id, month_start)
