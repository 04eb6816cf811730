-- uses: custom_fields_typed
SELECT
    field_id,
    count(value) FILTER (NOT malformed) AS n_valid,
    count(*) - count(value) AS n_null,
    count(*) FILTER (malformed) AS n_malformed
FROM custom_fields_typed
GROUP BY field_id
