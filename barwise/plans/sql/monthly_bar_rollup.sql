WITH {current_bars}
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min_null(o, t) AS open, arg_max_null(c, t) AS close,
       max(h) AS high, min(l) AS low, sum(v) AS volume, CAST(sum(n) AS BIGINT) AS trades,
       CAST(count(*) AS BIGINT) AS bars
FROM cur
GROUP BY 1, 2
