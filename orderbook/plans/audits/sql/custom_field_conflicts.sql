-- uses: custom_fields_typed, live_orders
SELECT
    order_id,
    field_id,
    count(DISTINCT [value]) AS n_texts,
    count(DISTINCT ts_value) + count(DISTINCT amount_value) + count(DISTINCT id_value) AS n_values
FROM custom_fields_typed
JOIN live_orders ON order_id = entity_id AND disabled = 0
GROUP BY ALL
HAVING n_texts > 1
