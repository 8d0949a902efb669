WITH {current_bars},
newest AS (SELECT date_trunc('day', max(fetched_at)) AS day FROM bar_payloads),
versions AS (
  SELECT e.*, state FROM bar_elements e, newest, (VALUES ('new'), ('old')) AS states(state)
  WHERE t IS NOT NULL AND (state = 'new' OR fetched_at < day)
  QUALIFY row_number() OVER (PARTITION BY state, symbol, t ORDER BY fetched_at DESC, response_id DESC, idx DESC) = 1
),
metrics AS (
  SELECT state, symbol, DATE '1970-01-01' + CAST(floor(t / 86400000) AS INTEGER) AS date, t AS "timestamp", c AS close_price,
         (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS daily_return,
         avg(c) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_avg_50,
         c - o AS price_change, (h - l) / NULLIF(l, 0) * 100 AS intraday_volatility
  FROM versions WINDOW w AS (PARTITION BY state, symbol ORDER BY t)
),
measures AS (
  SELECT state, symbol, "timestamp",
         unnest([close_price, daily_return, moving_avg_50, price_change, intraday_volatility]) AS v,
         generate_subscripts([1, 2, 3, 4, 5], 1) AS i
  FROM metrics
),
different AS (
  SELECT DISTINCT n.symbol, n."timestamp"
  FROM measures n JOIN measures o ON n.state = 'new' AND o.state = 'old' AND (n.symbol, n."timestamp", n.i) = (o.symbol, o."timestamp", o.i)
  WHERE (n.v IS NULL) <> (o.v IS NULL) OR abs(n.v - o.v) > 1e-9 * greatest(abs(n.v), abs(o.v))
)
SELECT symbol, date, "timestamp",
       CASE WHEN (symbol, "timestamp") IN (SELECT (symbol, "timestamp") FROM different) THEN 'changed' ELSE 'added' END AS change,
       close_price, daily_return, moving_avg_50, price_change, intraday_volatility
FROM metrics
WHERE state = 'new' AND ((symbol, "timestamp") IN (SELECT (symbol, "timestamp") FROM different)
                         OR (symbol, "timestamp") NOT IN (SELECT (symbol, "timestamp") FROM metrics WHERE state = 'old'))
