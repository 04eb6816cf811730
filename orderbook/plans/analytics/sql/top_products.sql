-- uses: ledger_rows
WITH sold AS (
    SELECT
        r.structure_id,
        l.product_id,
        count(DISTINCT r.order_id) AS n_orders,
        coalesce(sum(r.invoiced), 0) AS invoiced
    FROM ledger_rows r
    JOIN billing_lines l ON l.line_id = r.invoice_line_id
    WHERE r.fiscal_year = 2024 AND l.product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    structure_id,
    product_id,
    code AS product_code,
    (row_number() OVER (PARTITION BY structure_id ORDER BY invoiced DESC, product_id))::INT AS product_rank,
    n_orders,
    invoiced
FROM sold
LEFT JOIN products USING (product_id)
QUALIFY product_rank <= 10
