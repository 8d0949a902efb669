WITH {current_bars},
w AS (SELECT list_name, upper(trim(symbol)) AS symbol, start_date, end_date FROM watchlist)
SELECT DISTINCT w.list_name, c.symbol, c.date, c.t AS "timestamp", c.c AS close_price, c.v AS volume
FROM cur c JOIN w ON c.symbol = w.symbol
 AND (w.start_date IS NULL OR c.date >= w.start_date)
 AND (w.end_date IS NULL OR c.date <= w.end_date)
