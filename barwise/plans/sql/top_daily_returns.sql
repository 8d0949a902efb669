WITH {current_bars},
r AS (
  SELECT symbol, date, (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS ret
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY t)
),
k AS (
  SELECT date, symbol, ret, rank() OVER (PARTITION BY date ORDER BY ret DESC) AS rk
  FROM r WHERE ret IS NOT NULL
)
SELECT date, symbol, ret AS daily_return, CAST(rk AS INTEGER) AS rank FROM k WHERE rk <= 10
