WITH {current_bars}
SELECT symbol, date, t AS "timestamp", c AS close_price,
       (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS daily_return,
       avg(c) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_avg_50,
       c - o AS price_change,
       (h - l) / NULLIF(l, 0) * 100 AS intraday_volatility
FROM cur
WINDOW w AS (PARTITION BY symbol ORDER BY t)
