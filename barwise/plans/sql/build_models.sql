WITH {landing_rows},
macro AS (SELECT date, unemployment_rate FROM landing WHERE unemployment_rate IS NOT NULL),
joined AS (SELECT b.date, b.symbol FROM landing b LEFT JOIN macro m ON b.date = m.date)
SELECT 'staging' AS relation, CAST(count(*) AS BIGINT) AS row_count FROM landing
UNION ALL SELECT 'bars', count(*) FROM landing
UNION ALL SELECT 'macro', count(*) FROM macro
UNION ALL SELECT 'bar_metrics', count(*) FROM joined
UNION ALL SELECT 'daily_summary', count(*) FROM (SELECT date FROM joined GROUP BY date)
UNION ALL SELECT 'symbol_summary', count(*) FROM (SELECT symbol FROM joined GROUP BY symbol)
