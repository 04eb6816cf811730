-- uses: instalment_fiscal_year
WITH headed_lines AS (
    SELECT line_id, doc_type, status_id FROM billing_lines JOIN billing_docs USING (doc_id)
)
SELECT
    fiscal_year,
    CASE
        WHEN i.due_ts IS NULL THEN 'no_due_date'
        WHEN o.doc_type IS DISTINCT FROM 1400002 THEN 'no_order'
        WHEN coalesce(o.status_id, 1400029) IN (1400029, 1405149) THEN 'order_not_live'
        WHEN i.invoice_line_id IS NULL THEN 'unbilled'
        WHEN b.line_id IS NULL THEN 'no_invoice'
        WHEN b.doc_type NOT IN (1400004, 1400049) THEN 'other_type'
        ELSE 'billed'
    END AS outcome,
    count(*) AS n_instalments,
    coalesce(sum(i.amount), 0) AS amount
FROM instalments i
JOIN instalment_fiscal_year USING (instalment_id)
LEFT JOIN headed_lines o ON o.line_id = i.order_line_id
LEFT JOIN headed_lines b ON b.line_id = i.invoice_line_id
GROUP BY ALL
