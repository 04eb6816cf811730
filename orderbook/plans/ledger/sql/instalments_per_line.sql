-- uses: instalment_lineage
SELECT invoice_id, invoice_line_id, count(*) AS n_instalments
FROM instalment_lineage
GROUP BY ALL
