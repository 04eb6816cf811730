-- uses: live_instalments, custom_fields_wide
SELECT
    structure_id,
    activity_domain,
    coalesce(sum(amount) FILTER (quarter(due_ts) = 1), 0) AS q1,
    coalesce(sum(amount) FILTER (quarter(due_ts) = 2), 0) AS q2,
    coalesce(sum(amount) FILTER (quarter(due_ts) = 3), 0) AS q3,
    coalesce(sum(amount) FILTER (quarter(due_ts) = 4), 0) AS q4,
    coalesce(sum(amount), 0) AS scheduled
FROM live_instalments
LEFT JOIN (SELECT order_id, min(activity_domain) AS activity_domain FROM custom_fields_wide GROUP BY ALL)
    USING (order_id)
WHERE year(due_ts) = 2024
GROUP BY ALL
