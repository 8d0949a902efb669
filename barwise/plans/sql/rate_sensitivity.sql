WITH {current_bars}, {usable_observations},
closes AS (SELECT symbol, date_trunc('month', date) AS month, arg_max_null(c, t) AS c FROM cur GROUP BY ALL),
returns AS (
  SELECT a.symbol, a.month, (a.c - b.c) / NULLIF(b.c, 0) AS ret
  FROM closes a LEFT JOIN closes b ON a.symbol = b.symbol AND b.month = a.month - INTERVAL 1 MONTH
),
latest AS (
  SELECT obs_date, obs_value FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY fetched_at DESC, response_id DESC, idx DESC) AS rn
    FROM usable WHERE series_id = 'UNEMP_RATE'
  ) WHERE rn = 1
),
rates AS (SELECT date_trunc('month', obs_date) AS month, arg_max(obs_value, obs_date) AS rate FROM latest GROUP BY ALL),
changes AS (
  SELECT a.month, round(a.rate - b.rate, 6) AS change FROM rates a JOIN rates b ON b.month = a.month - INTERVAL 1 MONTH
),
pairs AS (SELECT symbol, ret, change FROM returns JOIN changes USING (month) WHERE ret IS NOT NULL),
found AS (
  SELECT symbol, count(*) AS months,
         CASE WHEN min(ret) < max(ret) AND min(change) < max(change) THEN corr(ret, change) END AS correlation
  FROM pairs GROUP BY symbol
)
SELECT s.symbol, coalesce(f.months, 0) AS months, f.correlation
FROM (SELECT DISTINCT symbol FROM cur) s LEFT JOIN found f USING (symbol)
