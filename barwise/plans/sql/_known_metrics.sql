fetches AS (
  SELECT symbol, t, fetched_at, c FROM bar_elements WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, t, fetched_at ORDER BY response_id DESC, idx DESC) = 1
),
periods AS (
  SELECT symbol, t, c, fetched_at AS valid_from,
         lead(fetched_at) OVER (PARTITION BY symbol, t ORDER BY fetched_at) AS valid_to
  FROM fetches
),
arrivals AS (SELECT symbol, t, min(fetched_at) AS known_at FROM fetches GROUP BY ALL),
moments AS (SELECT DISTINCT symbol, known_at FROM arrivals),
known AS (
  SELECT symbol, known_at, t, c,
         lag(c) OVER w AS previous,
         avg(c) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS average
  FROM moments JOIN periods USING (symbol)
  WHERE valid_from <= known_at AND (valid_to IS NULL OR valid_to > known_at)
  WINDOW w AS (PARTITION BY symbol, known_at ORDER BY t)
),
known_metrics AS (
  SELECT symbol, DATE '1970-01-01' + CAST(floor(t / 86400000) AS INTEGER) AS date, t AS "timestamp", known_at,
         c AS close_price, (c - previous) / NULLIF(previous, 0) AS daily_return, average AS moving_avg_50
  FROM known JOIN arrivals USING (symbol, t, known_at)
)
