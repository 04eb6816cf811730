-- uses: instalment_fiscal_year
SELECT i.* FROM instalments i JOIN instalment_fiscal_year USING (instalment_id) WHERE fiscal_year = 2024
