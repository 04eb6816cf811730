SELECT instalment_id, if(due_ts IS NULL, NULL, year(least(start_ts, due_ts)))::INT AS fiscal_year
FROM instalments
