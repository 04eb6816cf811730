-- uses: ledger_rows
WITH yearly AS (
    SELECT
        structure_id,
        fiscal_year,
        count(DISTINCT order_id) AS n_orders,
        sum(scheduled) AS scheduled,
        sum(invoiced) AS invoiced,
        sum(paid) AS paid
    FROM ledger_rows
    GROUP BY ALL
)
SELECT
    y.*,
    y.paid::DOUBLE / nullif(y.invoiced, 0)::DOUBLE AS collection_rate,
    y.invoiced - b.invoiced AS invoiced_change
FROM yearly y
LEFT JOIN yearly b ON b.structure_id IS NOT DISTINCT FROM y.structure_id AND b.fiscal_year = y.fiscal_year - 1
