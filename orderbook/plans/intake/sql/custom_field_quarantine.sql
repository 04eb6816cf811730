-- uses: custom_fields_typed, live_orders
SELECT entity_id, field_id, value, count(*) AS n_rows, count(o.order_id) > 0 AS on_live_order
FROM custom_fields_typed
LEFT JOIN live_orders o ON o.order_id = entity_id AND o.disabled = 0
WHERE malformed
GROUP BY entity_id, field_id, value
