-- uses: ledger_rows, ledger_by_amount
SELECT
    structure_id,
    fiscal_year,
    coalesce(sum(c.invoiced), 0) AS by_count,
    coalesce(sum(a.invoiced), 0) AS by_amount,
    by_count - by_amount AS gap
FROM (SELECT order_id, structure_id, fiscal_year, sum(invoiced) AS invoiced FROM ledger_rows GROUP BY ALL) c
LEFT JOIN ledger_by_amount a USING (order_id, fiscal_year)
GROUP BY structure_id, fiscal_year
