WITH {current_bars},
r AS (
  SELECT date, c, v, (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS ret
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY t)
)
SELECT date, CAST(count(*) AS BIGINT) AS symbols,
       CAST(count(*) FILTER (WHERE ret > 0) AS BIGINT) AS advancing,
       CAST(count(*) FILTER (WHERE ret < 0) AS BIGINT) AS declining,
       avg(c) AS mean_close, sum(v) AS total_volume
FROM r GROUP BY date
