-- uses: custom_fields_typed
-- Every choice of one row per field, a missing field standing as one row of nulls.
WITH slots AS (
    SELECT DISTINCT entity_id, unnest([33, 34, 35, 43]) AS field_id FROM custom_fields_typed WHERE entity_id IS NOT NULL
),
padded AS (
    SELECT * FROM slots LEFT JOIN custom_fields_typed USING (entity_id, field_id)
)
SELECT entity_id AS order_id, * EXCLUDE (entity_id, entry_id)
FROM (SELECT entity_id, value AS start_text, ts_value AS start_ts FROM padded WHERE field_id = 34)
JOIN (SELECT entity_id, value AS end_text, ts_value AS end_ts FROM padded WHERE field_id = 35) USING (entity_id)
JOIN (SELECT entity_id, value AS amount_text, amount_value AS contract_amount FROM padded WHERE field_id = 43)
    USING (entity_id)
JOIN (SELECT entity_id, id_value AS entry_id FROM padded WHERE field_id = 33) USING (entity_id)
LEFT JOIN (SELECT entry_id, text1 AS activity_domain FROM code_lists WHERE kind = 'constant') USING (entry_id)
