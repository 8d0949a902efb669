WITH {current_bars},
agg AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS bars,
         count(DISTINCT date) FILTER (WHERE isodow(date) < 6) AS covered
  FROM cur GROUP BY symbol
),
days AS (
  SELECT symbol, count(*) FILTER (WHERE isodow(d) < 6) AS weekdays
  FROM agg, LATERAL (SELECT unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS d)
  GROUP BY symbol
)
SELECT a.symbol, first_date, last_date, bars, CAST(weekdays AS BIGINT) AS weekdays,
       CAST(weekdays - covered AS BIGINT) AS missing
FROM agg a JOIN days USING (symbol)
