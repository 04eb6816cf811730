-- uses: ledger_backfill, allocate_payment
WITH headers AS (
    SELECT doc_id, structure_id, measure, coalesce(if(measure = 'paid', paid_amount, total_amount), 0) AS value
    FROM billing_docs, (VALUES ('invoiced'), ('paid')) measures(measure)
    WHERE doc_type IS NULL OR doc_type IN (1400004, 1400049)
),
line_values AS (
    SELECT line_id, structure_id, measure, coalesce(if(measure = 'paid', paid_share, amount), 0) AS value
    FROM headers
    JOIN billing_lines USING (doc_id)
    JOIN allocate_payment USING (line_id)
),
entries AS (
    SELECT structure_id, measure, 'header' AS kind, value FROM headers
    UNION ALL
    SELECT
        structure_id,
        measure,
        if(EXISTS (FROM ledger_backfill WHERE invoice_line_id = line_id), 'linked', 'unlinked'),
        value
    FROM line_values
    UNION ALL
    SELECT
        structure_id,
        measure,
        if(fiscal_year = min(fiscal_year) OVER (PARTITION BY line_id), 'first', 'later'),
        coalesce(if(measure = 'paid', paid, invoiced), 0)
    FROM line_values
    JOIN ledger_backfill ON invoice_line_id = line_id
),
steps AS (
    SELECT
        structure_id,
        measure,
        sum(if(kind = 'header', value, 0)) AS booked,
        sum(CASE WHEN kind = 'header' THEN -value WHEN kind LIKE '%linked' THEN value ELSE 0 END) AS header_gap,
        sum(if(kind = 'unlinked', -value, 0)) AS unlinked,
        sum(CASE kind WHEN 'first' THEN value WHEN 'linked' THEN -value ELSE 0 END) AS credit_effect,
        sum(if(kind = 'later', value, 0)) AS later_years
    FROM entries
    GROUP BY ALL
)
SELECT *, booked + header_gap + unlinked + credit_effect + later_years AS ledger_total FROM steps
