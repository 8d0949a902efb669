WITH {current_bars},
p AS (
  SELECT symbol, date, t, c, max(c) OVER (PARTITION BY symbol ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM cur
),
d AS (SELECT *, c / NULLIF(peak, 0) - 1 AS dd FROM p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY dd NULLS LAST, t) AS rn FROM d)
SELECT symbol, dd AS max_drawdown, CASE WHEN dd IS NOT NULL THEN date END AS trough_date,
       CASE WHEN dd IS NOT NULL THEN c END AS trough_close, CASE WHEN dd IS NOT NULL THEN peak END AS peak_close
FROM ranked WHERE rn = 1
