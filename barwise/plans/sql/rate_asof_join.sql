WITH {current_bars}, {usable_observations},
latest AS (
  SELECT obs_date, obs_value FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY fetched_at DESC, response_id DESC, idx DESC) AS rn
    FROM usable WHERE series_id = 'UNEMP_RATE'
  ) WHERE rn = 1
)
SELECT c.symbol, c.date, c.t AS "timestamp", c.c AS close_price, l.obs_date AS rate_date, l.obs_value AS unemployment_rate
FROM cur c ASOF LEFT JOIN latest l ON c.date >= l.obs_date
