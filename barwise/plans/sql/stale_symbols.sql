WITH {current_bars},
last AS (SELECT symbol, max(date) AS last_date FROM cur GROUP BY symbol),
behind AS (
  SELECT l.symbol, l.last_date, b.last_date AS benchmark_date,
         (SELECT count(*) FROM range(l.last_date + INTERVAL 1 DAY, b.last_date + INTERVAL 1 DAY, INTERVAL 1 DAY) AS d(day)
          WHERE isodow(day) <= 5) AS weekdays_behind
  FROM last l JOIN last b ON b.symbol = 'QVX'
)
SELECT * FROM behind WHERE weekdays_behind > 5
