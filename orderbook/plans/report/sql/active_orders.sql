-- uses: live_orders, custom_fields_typed
SELECT order_id, structure_id, ref AS order_ref, total_amount
FROM live_orders
WHERE disabled = 0
    AND order_id IN (SELECT entity_id FROM custom_fields_typed WHERE field_id = 34 AND year(ts_value) <= 2024)
    AND order_id IN (SELECT entity_id FROM custom_fields_typed WHERE field_id = 35 AND year(ts_value) >= 2024)
