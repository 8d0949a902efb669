WITH {current_bars},
e AS (SELECT * FROM bar_elements WHERE t IS NOT NULL),
g AS (
  SELECT symbol, t, CAST(count(DISTINCT {'v': v, 'vw': vw, 'o': o, 'c': c, 'h': h, 'l': l, 'n': n}) AS BIGINT) AS versions,
         CAST(count(DISTINCT response_id) AS BIGINT) AS responses
  FROM e GROUP BY symbol, t
),
f AS (
  SELECT DISTINCT symbol, t,
         first_value(c) OVER (PARTITION BY symbol, t ORDER BY fetched_at, response_id, idx) AS first_close,
         first_value(c) OVER (PARTITION BY symbol, t ORDER BY fetched_at DESC, response_id DESC, idx DESC) AS last_close
  FROM e
)
SELECT g.symbol, g.t AS "timestamp",
       DATE '1970-01-01' + CAST((g.t - (((g.t % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS date,
       versions, responses, first_close, last_close
FROM g JOIN f ON g.symbol = f.symbol AND g.t = f.t
WHERE versions >= 2
