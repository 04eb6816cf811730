-- uses: ledger_terms
SELECT
    order_id,
    invoice_line_id,
    repeats AS n_credits,
    ((repeats - 1) * own_amount)::DECIMAL(38, 6) AS scheduled_excess,
    (sign(net) * ((abs(net) * 20000 + n_sharing) // (2 * n_sharing)))::DECIMAL(32, 0) * 0.000001 AS invoiced_excess,
    (sign(cash) * ((abs(cash) * 20000 + parts) // (2 * parts)))::DECIMAL(32, 0) * 0.000001 AS paid_excess
FROM (
    SELECT
        *,
        n_own * (repeats - 1) * line_cents AS net,
        n_own * (repeats - 1) * paid_cents AS cash,
        n_sharing * n_lines AS parts
    FROM ledger_terms
    WHERE fiscal_year = 2024 AND repeats > 1
)
