-- uses: instalments_per_line
SELECT invoice_id, count(*) FILTER (n_instalments = 1) AS n_single, count(*) FILTER (n_instalments > 1) AS n_multi
FROM instalments_per_line
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
HAVING n_single > 0 AND n_multi > 0
