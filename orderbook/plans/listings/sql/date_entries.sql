-- uses: custom_fields_typed
SELECT entity_id AS order_id, field_id, value, ts_value AS moment
FROM custom_fields_typed
WHERE field_id IN (34, 35) AND entity_id IS NOT NULL
