bar_exploded AS (
  SELECT response_id, symbol, fetched_at, status,
         generate_subscripts(results, 1) - 1 AS idx, unnest(results) AS e
  FROM bar_payloads
),
bar_elements AS (
  SELECT response_id, symbol, fetched_at, status, CAST(idx AS INTEGER) AS idx,
         e.v AS v, e.vw AS vw, e.o AS o, e.c AS c, e.h AS h, e.l AS l, e.t AS t, e.n AS n
  FROM bar_exploded
),
cur AS (
  SELECT symbol, t,
         DATE '1970-01-01' + CAST((t - (((t % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS date,
         v, vw, o, c, h, l, n, response_id, fetched_at, idx
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, t ORDER BY fetched_at DESC, response_id DESC, idx DESC) AS rn
    FROM bar_elements WHERE t IS NOT NULL
  ) WHERE rn = 1
)
