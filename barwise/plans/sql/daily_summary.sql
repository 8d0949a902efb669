WITH {landing_rows},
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
)
SELECT date, avg(volume) AS avg_volume, avg(close_price) AS avg_close_price,
       avg(opening_price) AS avg_opening_price, avg(highest_price) AS avg_highest_price,
       avg(lowest_price) AS avg_lowest_price, avg(unemployment_rate) AS avg_unemployment_rate,
       CAST(count(*) AS BIGINT) AS record_count
FROM joined
GROUP BY date
