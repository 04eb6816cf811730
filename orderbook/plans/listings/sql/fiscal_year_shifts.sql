-- uses: instalment_fiscal_year
SELECT year(due_ts)::INT AS due_year, fiscal_year, count(*) AS n_instalments, coalesce(sum(amount), 0) AS amount
FROM instalments
JOIN instalment_fiscal_year USING (instalment_id)
GROUP BY ALL
