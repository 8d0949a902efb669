landing_src AS (
  SELECT file_id, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM landing_lines
),
landing_split AS (
  SELECT file_id, line_no, line, string_split(line, ',') AS f
  FROM landing_src
  WHERE line_no <> 1 AND line <> ''
    AND line <> 'date,index,volume,volume_weighted_avg_price,opening_price,close_price,highest_price,lowest_price,timestamp,number_of_trades,symbol,realtime_start,realtime_end,unemployment_rate'
),
landing AS (
  SELECT
    file_id, line_no,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS "index",
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS volume,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS DOUBLE) END AS volume_weighted_avg_price,
    CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS opening_price,
    CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[6] AS DOUBLE) END AS close_price,
    CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[7] AS DOUBLE) END AS highest_price,
    CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[8] AS DOUBLE) END AS lowest_price,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS "timestamp",
    CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS number_of_trades,
    NULLIF(f[11], '') AS symbol,
    NULLIF(f[12], '') AS realtime_start,
    NULLIF(f[13], '') AS realtime_end,
    CASE WHEN regexp_full_match(f[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[14] AS DOUBLE) END AS unemployment_rate
  FROM landing_split
)
