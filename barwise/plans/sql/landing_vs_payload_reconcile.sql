WITH {landing_rows}, {current_bars},
ls AS (SELECT symbol, date, min(close_price) AS lc FROM landing
       WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date),
ps AS (SELECT symbol, date, arg_max_null(c, t) AS pc FROM cur GROUP BY symbol, date),
j AS (
  SELECT coalesce(ls.symbol, ps.symbol) AS symbol, coalesce(ls.date, ps.date) AS date, lc, pc,
         CASE WHEN ps.symbol IS NULL THEN 'landing_only'
              WHEN ls.symbol IS NULL THEN 'payload_only'
              WHEN lc IS DISTINCT FROM pc THEN 'close_differs' END AS status
  FROM ls FULL OUTER JOIN ps ON ls.symbol = ps.symbol AND ls.date = ps.date
)
SELECT symbol, date, lc AS landing_close, pc AS payload_close, status FROM j WHERE status IS NOT NULL
