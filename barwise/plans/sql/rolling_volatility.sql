WITH {current_bars},
r AS (
  SELECT symbol, date, t, (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS ret
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY t)
)
SELECT symbol, date, t AS "timestamp", ret AS daily_return,
       stddev_samp(ret) OVER (PARTITION BY symbol ORDER BY t ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS volatility_20,
       stddev_samp(ret) OVER (PARTITION BY symbol ORDER BY t ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252) AS annualized_volatility
FROM r
