WITH {current_bars}
SELECT symbol, date, t AS "timestamp", c AS close_price, v AS volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t DESC) AS rk FROM cur)
WHERE rk = 1
