-- uses: custom_fields_typed, custom_fields_wide
WITH votes AS (
    SELECT entity_id AS order_id, field_id, ts_value, amount_value, c.text1 AS domain, count(*) AS n_rows
    FROM custom_fields_typed f
    LEFT JOIN code_lists c ON c.kind = 'constant' AND c.entry_id = f.id_value
    WHERE trim(f.value, ' ') <> '' AND (ts_value IS NOT NULL OR amount_value IS NOT NULL OR c.text1 IS NOT NULL)
    GROUP BY ALL
)
SELECT
    order_id,
    first(ts_value ORDER BY n_rows DESC, ts_value) FILTER (field_id = 34) AS start_ts,
    first(ts_value ORDER BY n_rows DESC, ts_value DESC) FILTER (field_id = 35) AS end_ts,
    first(amount_value ORDER BY n_rows DESC, amount_value DESC) FILTER (field_id = 43) AS contract_amount,
    first(domain ORDER BY n_rows DESC, domain) FILTER (field_id = 33) AS activity_domain,
    concat_ws(
        ',',
        if(count_if(field_id = 34) > 1, 'start_ts', NULL),
        if(count_if(field_id = 35) > 1, 'end_ts', NULL),
        if(count_if(field_id = 43) > 1, 'contract_amount', NULL),
        if(count_if(field_id = 33) > 1, 'activity_domain', NULL)
    ) AS disputed,
    n_combinations
FROM (SELECT order_id, count(*) AS n_combinations FROM custom_fields_wide GROUP BY order_id)
LEFT JOIN votes USING (order_id)
GROUP BY order_id, n_combinations
