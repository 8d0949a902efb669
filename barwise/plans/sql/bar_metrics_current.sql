WITH {current_bars}, {usable_observations},
latest AS (
  SELECT obs_date, obs_value FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY fetched_at DESC, response_id DESC, idx DESC) AS rn
    FROM usable WHERE series_id = 'UNEMP_RATE'
  ) WHERE rn = 1
),
m AS (
  SELECT symbol, date, t, v, c,
         (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS daily_return,
         avg(c) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_avg_50,
         c - o AS price_change,
         (h - l) / NULLIF(l, 0) * 100 AS intraday_volatility
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY t)
)
SELECT m.symbol, m.date, m.t AS "timestamp", m.v AS volume, m.c AS close_price, daily_return, moving_avg_50,
       price_change, intraday_volatility, l.obs_date AS rate_date, l.obs_value AS unemployment_rate
FROM m ASOF LEFT JOIN latest l ON m.date >= l.obs_date
