-- uses: due_month_totals
SELECT * FROM due_month_totals
