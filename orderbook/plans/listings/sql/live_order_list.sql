-- uses: live_orders
SELECT order_id, ref, version, status_id FROM live_orders
