-- uses: ledger_terms, live_instalments
-- DuckDB divides decimals as doubles, so shares are worked out in whole millionths.
WITH fractions AS (
    SELECT
        *,
        n_own * (repeats * line_cents + credit_cents) AS net,
        n_own * (repeats * paid_cents + credit_cents) AS cash,
        n_sharing * n_lines AS parts
    FROM ledger_terms
)
SELECT
    fiscal_year, order_id, structure_id, invoice_id, invoice_structure_id, invoice_line_id,
    (repeats * own_amount)::DECIMAL(38, 6) AS scheduled,
    (sign(net) * ((abs(net) * 20000 + n_sharing) // (2 * n_sharing)))::DECIMAL(32, 0) * 0.000001 AS invoiced,
    (sign(cash) * ((abs(cash) * 20000 + parts) // (2 * parts)))::DECIMAL(32, 0) * 0.000001 AS paid
FROM fractions
UNION ALL BY NAME
SELECT fiscal_year, order_id, structure_id, sum(amount)::DECIMAL(38, 6) AS scheduled, 0 AS invoiced, 0 AS paid
FROM live_instalments
WHERE invoice_line_id IS NULL AND fiscal_year IS NOT NULL
GROUP BY fiscal_year, order_id, structure_id
