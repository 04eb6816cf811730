-- uses: live_orders
SELECT ref, count(ref) AS n_orders FROM live_orders GROUP BY ref HAVING n_orders > 1
