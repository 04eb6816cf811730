-- uses: live_orders, live_instalments, custom_fields_typed
WITH ceilings AS (
    SELECT order_id, max(amount_value) AS contract_amount
    FROM live_orders
    JOIN custom_fields_typed ON entity_id = order_id AND amount_value IS NOT NULL
    GROUP BY order_id
),
running AS (
    SELECT *, sum(coalesce(amount, 0)) OVER (PARTITION BY order_id ORDER BY due_ts::DATE) AS due_so_far
    FROM live_instalments
    WHERE due_ts IS NOT NULL
)
SELECT
    order_id,
    contract_amount,
    coalesce(sum(amount), 0) AS scheduled,
    contract_amount - coalesce(sum(amount), 0) AS remaining,
    min(due_ts::DATE) FILTER (due_so_far > contract_amount) AS exceeded_on
FROM ceilings
LEFT JOIN running USING (order_id)
GROUP BY order_id, contract_amount
