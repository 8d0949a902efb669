WITH {current_bars},
first AS (
  SELECT symbol, t, min(fetched_at) AS first_fetch FROM bar_elements WHERE t IS NOT NULL GROUP BY symbol, t
),
d AS (
  SELECT symbol,
         DATE '1970-01-01' + CAST((t - (((t % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS date,
         CAST(timezone('UTC', first_fetch) AS DATE) AS fetch_date
  FROM first
)
SELECT symbol, fetch_date, CAST(count(*) AS BIGINT) AS bars, avg(fetch_date - date) AS mean_latency_days,
       CAST(max(fetch_date - date) AS INTEGER) AS max_latency_days
FROM d GROUP BY symbol, fetch_date
