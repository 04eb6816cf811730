-- uses: training_periods
SELECT year(start_ts)::INT AS start_year, year(end_ts)::INT AS end_year, count(*) AS n_periods
FROM training_periods
GROUP BY ALL
