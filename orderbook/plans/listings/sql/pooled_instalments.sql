-- uses: instalment_lineage
SELECT * EXCLUDE (amount), count(*) OVER (PARTITION BY invoice_line_id) AS n_instalments
FROM instalment_lineage
WHERE invoice_id IS NOT NULL
QUALIFY n_instalments > 1
