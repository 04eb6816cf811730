WITH stretches AS (
    SELECT
        doc_id,
        structure_id,
        total_amount,
        sum(total_amount) OVER (PARTITION BY structure_id ORDER BY doc_id) AS reach
    FROM billing_docs
    WHERE doc_type = 1400004 AND total_amount > 0
),
points AS (
    SELECT unnest(generate_series(25000, max(reach)::BIGINT + 1, 50000)) AS point FROM stretches
)
SELECT doc_id AS invoice_id, structure_id, total_amount, count(*) AS hits
FROM stretches
JOIN points ON point > reach - total_amount AND point <= reach
GROUP BY ALL
