bars AS (
  SELECT date, volume, volume_weighted_avg_price, opening_price, close_price, highest_price, lowest_price,
         "timestamp", number_of_trades, symbol
  FROM landing
),
macro AS (
  SELECT date, unemployment_rate FROM landing WHERE unemployment_rate IS NOT NULL
),
joined AS (
  SELECT b.*, m.unemployment_rate FROM bars b LEFT JOIN macro m ON b.date = m.date
),
metrics AS (
SELECT date, symbol, volume, volume_weighted_avg_price, opening_price, close_price, highest_price,
       lowest_price, number_of_trades,
       (close_price - lag(close_price) OVER w) / NULLIF(lag(close_price) OVER w, 0) AS daily_return,
       avg(close_price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_avg_50,
       close_price - opening_price AS price_change,
       (highest_price - lowest_price) / NULLIF(lowest_price, 0) * 100 AS intraday_volatility
FROM joined
WINDOW w AS (PARTITION BY symbol ORDER BY date ASC NULLS LAST, close_price ASC NULLS LAST, volume ASC NULLS LAST,
             volume_weighted_avg_price ASC NULLS LAST, opening_price ASC NULLS LAST, highest_price ASC NULLS LAST,
             lowest_price ASC NULLS LAST, number_of_trades ASC NULLS LAST)
)
SELECT 'avg_volume' AS report, symbol, CAST(NULL AS TIMESTAMP) AS date, avg(volume) AS value
FROM metrics WHERE symbol IS NOT NULL GROUP BY symbol
UNION ALL
SELECT 'avg_trades', symbol, CAST(NULL AS TIMESTAMP), avg(number_of_trades)
FROM metrics WHERE symbol IS NOT NULL GROUP BY symbol
UNION ALL
SELECT 'return_series', symbol, CAST(date AS TIMESTAMP), avg(daily_return)
FROM metrics WHERE symbol IS NOT NULL AND date IS NOT NULL AND daily_return IS NOT NULL GROUP BY symbol, date
UNION ALL
SELECT 'volatility_series', symbol, CAST(date AS TIMESTAMP), avg(intraday_volatility)
FROM metrics WHERE symbol IS NOT NULL AND date IS NOT NULL AND intraday_volatility IS NOT NULL GROUP BY symbol, date
UNION ALL
SELECT 'trades_series', symbol, CAST(date AS TIMESTAMP), avg(number_of_trades)
FROM metrics WHERE symbol IS NOT NULL AND date IS NOT NULL AND number_of_trades IS NOT NULL GROUP BY symbol, date
