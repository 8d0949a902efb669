WITH {current_bars},
{landing_rows},
whole AS (
  SELECT file_id, line_no,
         TRY_CAST(NULLIF(regexp_extract(f[2], '^([+-]?[0-9]+)\.0+$', 1), '') AS INTEGER) AS whole_index,
         TRY_CAST(NULLIF(regexp_extract(f[9], '^([+-]?[0-9]+)\.0+$', 1), '') AS BIGINT) AS whole_timestamp,
         TRY_CAST(NULLIF(regexp_extract(f[10], '^([+-]?[0-9]+)\.0+$', 1), '') AS INTEGER) AS whole_trades
  FROM landing_split WHERE len(f) = 14
),
latest AS (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY t DESC) = 1),
pairs AS (
  SELECT l.*, whole_index, whole_timestamp, whole_trades, v, vw, o, c, h, b.l AS low, n
  FROM landing l JOIN whole USING (file_id, line_no) LEFT JOIN latest b ON b.symbol = l.symbol AND b.date = l.date
)
SELECT file_id, line_no, date, coalesce("index", whole_index) AS "index", coalesce(volume, v) AS volume,
       coalesce(volume_weighted_avg_price, vw) AS volume_weighted_avg_price, coalesce(opening_price, o) AS opening_price,
       coalesce(close_price, c) AS close_price, coalesce(highest_price, h) AS highest_price,
       coalesce(lowest_price, low) AS lowest_price, coalesce("timestamp", whole_timestamp) AS "timestamp",
       coalesce(number_of_trades, whole_trades, n) AS number_of_trades, symbol, realtime_start, realtime_end,
       unemployment_rate,
       CAST("index" IS NULL AND whole_index IS NOT NULL AS INTEGER) + CAST(volume IS NULL AND v IS NOT NULL AS INTEGER)
       + CAST(volume_weighted_avg_price IS NULL AND vw IS NOT NULL AS INTEGER)
       + CAST(opening_price IS NULL AND o IS NOT NULL AS INTEGER) + CAST(close_price IS NULL AND c IS NOT NULL AS INTEGER)
       + CAST(highest_price IS NULL AND h IS NOT NULL AS INTEGER) + CAST(lowest_price IS NULL AND low IS NOT NULL AS INTEGER)
       + CAST("timestamp" IS NULL AND whole_timestamp IS NOT NULL AS INTEGER)
       + CAST(number_of_trades IS NULL AND coalesce(whole_trades, n) IS NOT NULL AS INTEGER) AS mended
FROM pairs
