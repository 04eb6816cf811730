WITH texts AS (
    SELECT *, trim(value, ' ') AS text, replace(trim(value, ' '), ',', '.') AS number
    FROM custom_fields
    WHERE field_id IN (33, 34, 35, 43)
),
moments AS (
    SELECT
        *,
        CASE
            WHEN text = '' THEN TIMESTAMP '1900-01-01'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?')
                THEN try_strptime(replace(text, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
            WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}( \d\d:\d\d:\d\d)?')
                THEN try_strptime(text, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
        END AS moment
    FROM texts
)
SELECT
    entity_id,
    field_id,
    value,
    if(field_id IN (34, 35) AND year(moment) >= 1753, moment, NULL) AS ts_value,
    if(field_id = 43 AND regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(number AS DECIMAL(12, 2)), NULL)
        AS amount_value,
    if(field_id = 33 AND regexp_full_match(text, '([+-]?\d+)?'), if(text = '', 0, try_cast(text AS BIGINT)), NULL)
        AS id_value,
    value IS NOT NULL AND ts_value IS NULL AND amount_value IS NULL AND id_value IS NULL AS malformed
FROM moments
