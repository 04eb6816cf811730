-- uses: ledger_rows
SELECT
    structure_id AS order_structure_id,
    invoice_structure_id,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT invoice_id) AS n_invoices,
    sum(scheduled) AS scheduled,
    sum(invoiced) AS invoiced,
    sum(paid) AS paid
FROM ledger_rows
WHERE fiscal_year = 2024 AND invoice_line_id IS NOT NULL AND (structure_id = invoice_structure_id) IS NOT TRUE
GROUP BY ALL
