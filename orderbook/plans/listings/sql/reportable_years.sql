-- uses: instalment_fiscal_year
SELECT fiscal_year::VARCHAR AS report_year, count(*) AS n_instalments
FROM instalment_fiscal_year
WHERE fiscal_year IS NOT NULL
GROUP BY ALL
