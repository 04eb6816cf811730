-- uses: instalments_per_line
SELECT * FROM instalments_per_line WHERE n_instalments > 1
