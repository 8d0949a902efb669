WITH {current_bars},
bars AS (SELECT symbol, date, t, c FROM cur WHERE c IS NOT NULL),
latest AS (SELECT max(date) AS as_of FROM bars WHERE symbol = 'QVX'),
periods AS (
  SELECT as_of, period, CAST(as_of - span AS DATE) AS begin_date
  FROM latest, (VALUES ('1M', INTERVAL 1 MONTH), ('3M', INTERVAL 3 MONTH), ('6M', INTERVAL 6 MONTH),
                       ('1Y', INTERVAL 1 YEAR), ('3Y', INTERVAL 3 YEAR), ('5Y', INTERVAL 5 YEAR)) AS spans(period, span)
  UNION ALL
  SELECT as_of, 'YTD', CAST(date_trunc('year', as_of) AS DATE) - 1 FROM latest
),
closes AS (
  SELECT symbol, period, begin_date, as_of,
         arg_max(c, t) FILTER (date BETWEEN as_of - 4 AND as_of) AS last_close,
         arg_max(c, t) FILTER (date BETWEEN begin_date - 4 AND begin_date) AS first_close
  FROM bars, periods WHERE as_of IS NOT NULL
  GROUP BY ALL
),
returns AS (
  SELECT symbol, period, begin_date, as_of, (last_close - first_close) / NULLIF(first_close, 0) AS total_return FROM closes
)
SELECT r.*, b.total_return AS benchmark_return
FROM returns r JOIN returns b ON b.symbol = 'QVX' AND b.period = r.period
