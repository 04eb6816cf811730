-- uses: training_periods
SELECT * FROM training_periods WHERE start_ts < TIMESTAMP '2025-01-01' AND end_ts >= TIMESTAMP '2024-01-01'
