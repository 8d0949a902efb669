WITH {current_bars},
returns AS (
  SELECT symbol, t, date, (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS r
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY t)
),
daily AS (
  SELECT symbol, date, r FROM returns QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY t DESC) = 1
),
entries AS (SELECT DISTINCT list_name, upper(trim(symbol)) AS symbol FROM watchlist),
pairs AS (
  SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM entries a JOIN entries b ON a.list_name = b.list_name AND a.symbol < b.symbol
),
together AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.r AS ra, b.r AS rb
  FROM pairs JOIN daily a ON a.symbol = symbol_a JOIN daily b ON b.symbol = symbol_b AND b.date = a.date
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL
)
SELECT symbol_a, symbol_b, count(ra) AS days,
       CASE WHEN min(ra) < max(ra) AND min(rb) < max(rb) THEN corr(ra, rb) END AS correlation
FROM pairs LEFT JOIN together USING (symbol_a, symbol_b)
GROUP BY symbol_a, symbol_b
