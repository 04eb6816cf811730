-- uses: invoice_sizes
SELECT
    invoice_id,
    (
        sign(due) * ((abs(due) * 20000 + n_lines) // (2 * n_lines))
        - sign(paid) * ((abs(paid) * 20000 + n_lines) // (2 * n_lines))
    )::DECIMAL(32, 0) * 0.000001 AS unpaid_share
FROM (
    SELECT
        *,
        (total_amount::DECIMAL(30, 2) * 100)::HUGEINT AS due,
        (paid_amount::DECIMAL(30, 2) * 100)::HUGEINT AS paid
    FROM invoice_sizes
)
