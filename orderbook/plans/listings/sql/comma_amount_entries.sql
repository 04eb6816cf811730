SELECT entity_id AS order_id, value, translate(value, ',', '.') AS with_point
FROM custom_fields
WHERE field_id = 43 AND entity_id IS NOT NULL AND with_point <> value
