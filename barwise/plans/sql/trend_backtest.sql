WITH {current_bars},
{known_metrics},
signals AS (
  SELECT cur.symbol, t, c, coalesce(close_price - moving_avg_50 > 1e-9 * moving_avg_50, false) AS signal
  FROM cur LEFT JOIN known_metrics k ON k.symbol = cur.symbol AND k."timestamp" = t
  WHERE c > 0
),
steps AS (
  SELECT symbol, t, c, c / lag(c) OVER w AS growth, coalesce(lag(signal) OVER w, false) AS held
  FROM signals WINDOW w AS (PARTITION BY symbol ORDER BY t)
),
entered AS (
  SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY symbol ORDER BY t), false) AS entry FROM steps
)
SELECT symbol, count(*) AS bars, count(*) FILTER (held) AS held, count(*) FILTER (entry) AS entries,
       coalesce(product(growth) FILTER (held), 1) AS strategy_growth, arg_max(c, t) / arg_min(c, t) AS hold_growth
FROM entered GROUP BY symbol
