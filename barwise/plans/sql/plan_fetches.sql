WITH wanted AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol,
         CAST(unnest(generate_series(CAST(coalesce(start_date, DATE '2015-01-01') AS TIMESTAMP),
                                     CAST(coalesce(end_date, DATE '2024-12-31') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM watchlist
),
covered AS (
  SELECT DISTINCT symbol, CAST(unnest(generate_series(CAST(range_from AS TIMESTAMP),
         CAST(least(range_to, CAST(fetched_at AS DATE) - 1) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM bar_payloads WHERE results IS NOT NULL
),
weekdays AS (
  SELECT CAST(day AS DATE) AS day, row_number() OVER (ORDER BY day) AS number
  FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2060-12-31', INTERVAL 1 DAY) AS s(day)
  WHERE isodow(day) <= 5
),
missing AS (
  SELECT symbol, day, number - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run
  FROM (SELECT * FROM wanted EXCEPT SELECT * FROM covered) JOIN weekdays USING (day)
)
SELECT symbol, min(day) AS range_from, max(day) AS range_to, count(*) AS weekdays
FROM missing GROUP BY symbol, run
