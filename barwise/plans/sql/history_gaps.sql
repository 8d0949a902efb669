WITH {current_bars},
g AS (SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY t) AS prev_date, date FROM cur)
SELECT symbol, prev_date, date, CAST(date - prev_date AS INTEGER) AS gap_days
FROM g WHERE date - prev_date > 4
