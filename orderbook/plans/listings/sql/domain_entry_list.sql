-- uses: custom_fields_typed
SELECT entity_id AS order_id, value, text1 AS activity_domain
FROM custom_fields_typed
LEFT JOIN code_lists ON kind = 'constant' AND entry_id = id_value
WHERE field_id = 33 AND entity_id IS NOT NULL
