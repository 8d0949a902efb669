WITH {current_bars},
r AS (
  SELECT symbol, date, (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS ret
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY t)
),
wl AS (SELECT list_name, upper(trim(symbol)) AS symbol, start_date, end_date FROM watchlist),
sel AS (
  SELECT DISTINCT wl.list_name, r.symbol, r.date, r.ret
  FROM r JOIN wl ON r.symbol = wl.symbol
   AND (wl.start_date IS NULL OR r.date >= wl.start_date)
   AND (wl.end_date IS NULL OR r.date <= wl.end_date)
)
SELECT list_name, date, CAST(count(ret) AS BIGINT) AS symbols, avg(ret) AS mean_return FROM sel GROUP BY list_name, date
