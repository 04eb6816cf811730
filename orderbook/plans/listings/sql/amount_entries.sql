-- uses: custom_fields_typed
SELECT entity_id AS order_id, value, amount_value AS contract_amount
FROM custom_fields_typed
WHERE field_id = 43 AND entity_id IS NOT NULL
