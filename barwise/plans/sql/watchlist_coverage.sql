WITH {current_bars},
w AS (SELECT watch_id, list_name, upper(trim(symbol)) AS symbol, start_date, end_date FROM watchlist)
SELECT w.watch_id, w.list_name, w.symbol, CAST(count(c.t) AS BIGINT) AS bars, min(c.date) AS first_date,
       max(c.date) AS last_date
FROM w LEFT JOIN cur c ON c.symbol = w.symbol
 AND (w.start_date IS NULL OR c.date >= w.start_date)
 AND (w.end_date IS NULL OR c.date <= w.end_date)
GROUP BY 1, 2, 3
