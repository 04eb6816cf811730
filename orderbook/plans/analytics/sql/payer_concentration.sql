-- uses: order_year_amounts, live_orders
SELECT
    *,
    row_number() OVER ranked AS payer_rank,
    invoiced::DOUBLE / (sum(invoiced) OVER ())::DOUBLE AS share,
    (sum(invoiced) OVER ranked)::DOUBLE / (sum(invoiced) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT payer_id, sum(invoiced) AS invoiced FROM order_year_amounts JOIN live_orders USING (order_id) GROUP BY ALL)
WHERE payer_id IS NOT NULL AND invoiced > 0
WINDOW ranked AS (ORDER BY invoiced DESC, payer_id)
