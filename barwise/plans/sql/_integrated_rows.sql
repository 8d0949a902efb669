chosen AS (
  SELECT response_id FROM observation_payloads
  WHERE series_id = 'UNEMP_RATE' AND observations IS NOT NULL
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
),
obs AS (SELECT unnest(observations) AS e FROM observation_payloads WHERE response_id IN (SELECT response_id FROM chosen)),
rates AS (
  SELECT CAST(try_strptime(e.date, '%Y-%m-%d') AS DATE) AS d, e.realtime_start AS rs, e.realtime_end AS re,
         CASE WHEN regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(e.value AS DOUBLE) END AS rate
  FROM obs
  WHERE regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(e.date, '%Y-%m-%d') IS NOT NULL
),
landing AS (
SELECT c.date, c.idx AS "index", c.v AS volume, c.vw AS volume_weighted_avg_price, c.o AS opening_price,
       c.c AS close_price, c.h AS highest_price, c.l AS lowest_price, c.t AS "timestamp", c.n AS number_of_trades,
       c.symbol, r.rs AS realtime_start, r.re AS realtime_end, r.rate AS unemployment_rate
FROM cur c LEFT JOIN rates r ON c.date = r.d
)
