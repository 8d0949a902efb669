WITH landing_src AS (
  SELECT file_id, line_no, line AS stored,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM landing_lines
),
kept AS (
  SELECT file_id, line_no, stored, string_split(line, ',') AS f
  FROM landing_src
  WHERE line_no <> 1 AND line <> ''
    AND line <> 'date,index,volume,volume_weighted_avg_price,opening_price,close_price,highest_price,lowest_price,timestamp,number_of_trades,symbol,realtime_start,realtime_end,unemployment_rate'
),
checked AS (
  SELECT file_id, line_no, stored, len(f) AS n,
    (f[1] <> '' AND (NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f[1], '%Y-%m-%d') IS NULL))
    OR (f[2] <> '' AND (NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL))
    OR list_bool_or([x <> '' AND NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') FOR x IN [f[3], f[4], f[5], f[6], f[7], f[8], f[14]]])
    OR (f[9] <> '' AND (NOT regexp_full_match(f[9], '[+-]?[0-9]+') OR TRY_CAST(f[9] AS BIGINT) IS NULL))
    OR (f[10] <> '' AND (NOT regexp_full_match(f[10], '[+-]?[0-9]+') OR TRY_CAST(f[10] AS INTEGER) IS NULL)) AS bad
  FROM kept
)
SELECT file_id, line_no,
       CASE WHEN n <> 14 THEN 'field_count' ELSE 'bad_field' END AS reason,
       stored AS line
FROM checked
WHERE n <> 14 OR bad
