-- uses: order_year_ledger
SELECT
    order_id,
    count(invoice_line_id) AS n_invoice_lines,
    sum(scheduled) AS scheduled,
    sum(invoiced) AS invoiced,
    sum(paid) AS paid
FROM order_year_ledger
GROUP BY order_id
