-- uses: live_instalments
WITH dated AS (
    SELECT customer_id, year(due_ts)::INT AS due_year, amount FROM live_instalments WHERE due_ts IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(due_year) AS cohort_year FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT
    cohort_year,
    due_year,
    count(DISTINCT customer_id) AS n_customers,
    coalesce(sum(amount), 0) AS scheduled,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM dated
JOIN cohorts USING (customer_id)
JOIN (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_year)
GROUP BY cohort_year, due_year, cohort_size
