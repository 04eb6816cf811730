-- uses: billed_instalments
SELECT
    i.invoice_line_id,
    i.invoice_id,
    min(fiscal_year) AS first_year,
    max(fiscal_year) AS last_year,
    count(DISTINCT fiscal_year) AS n_years,
    l.amount,
    l.amount::DECIMAL(38, 2) * (count(DISTINCT fiscal_year) - 1) AS recounted
FROM billed_instalments i
JOIN billing_lines l ON l.line_id = i.invoice_line_id
GROUP BY i.invoice_line_id, i.invoice_id, l.amount
HAVING n_years > 1
