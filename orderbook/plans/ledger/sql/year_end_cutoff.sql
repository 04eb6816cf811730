-- uses: live_orders, training_periods, ledger_by_amount
WITH days AS (
    SELECT
        order_id,
        structure_id,
        (coalesce(total_amount, 0)::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        if(end_ts::DATE >= start_ts::DATE, end_ts::DATE - start_ts::DATE + 1, NULL) AS n_days,
        greatest(least(end_ts::DATE, DATE '2024-12-31') - start_ts::DATE + 1, 0) AS days_passed
    FROM live_orders
    LEFT JOIN training_periods USING (order_id)
    WHERE disabled = 0
),
balances AS (
    SELECT
        order_id,
        structure_id,
        (sign(cents) * ((2 * abs(cents) * days_passed + n_days) // (2 * n_days)))::DECIMAL(36, 0) * 0.01 AS earned,
        round(coalesce(billed, 0), 2)::DECIMAL(38, 2) AS invoiced
    FROM days
    LEFT JOIN (
        SELECT order_id, sum(invoiced) AS billed FROM ledger_by_amount WHERE fiscal_year <= 2024 GROUP BY order_id
    ) USING (order_id)
)
SELECT
    *,
    if(earned < invoiced, 0, earned - invoiced) AS accrued,
    if(invoiced < earned, 0, invoiced - earned) AS deferred
FROM balances
