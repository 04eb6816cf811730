-- uses: active_orders, training_periods
WITH order_months AS (
    SELECT
        order_id,
        structure_id,
        date_trunc('month', day)::DATE AS month_start,
        date_diff('day', start_ts::DATE, end_ts::DATE) + 1 AS period_days,
        (coalesce(total_amount, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        count(*) AS month_days
    FROM active_orders
    JOIN training_periods USING (order_id)
    JOIN range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) days(day)
        ON day BETWEEN start_ts::DATE AND end_ts::DATE
    GROUP BY ALL
)
SELECT
    structure_id,
    month_start,
    count(*) AS n_orders,
    sum(sign(cents) * ((2 * abs(cents) * month_days + period_days) // (2 * period_days)))::DECIMAL(36, 0) * 0.01
        AS accrued
FROM order_months
GROUP BY ALL
