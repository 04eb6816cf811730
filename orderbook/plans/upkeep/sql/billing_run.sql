-- uses: live_instalments
WITH new_lines AS (
    SELECT i.structure_id, o.payer_id, order_id, order_line_id, fiscal_year, count(*) AS n, sum(amount) AS amount
    FROM live_instalments i
    JOIN live_orders o USING (order_id)
    WHERE invoice_line_id IS NULL AND due_ts < TIMESTAMP '2025-07-01'
        AND amount IS NOT NULL AND o.disabled = 0 AND o.structure_id IS NOT NULL AND o.payer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    structure_id,
    dense_rank() OVER (PARTITION BY structure_id ORDER BY payer_id) AS invoice_no,
    row_number() OVER (document ORDER BY order_line_id, fiscal_year) AS line_no,
    if(sum(amount) OVER document < 0, 1400049, 1400004)::BIGINT AS doc_type,
    payer_id,
    sum(amount) OVER document AS total_amount,
    order_id,
    order_line_id,
    fiscal_year,
    n AS n_instalments,
    amount
FROM new_lines
WINDOW document AS (PARTITION BY structure_id, payer_id)
