-- uses: custom_fields_typed
SELECT
    entity_id AS order_id,
    min(ts_value) FILTER (field_id = 34) AS start_ts,
    max(ts_value) FILTER (field_id = 35) AS end_ts
FROM custom_fields_typed
WHERE entity_id IS NOT NULL AND field_id IN (34, 35)
GROUP BY entity_id
