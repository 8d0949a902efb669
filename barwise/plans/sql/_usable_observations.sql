obs_exploded AS (
  SELECT response_id, series_id, fetched_at,
         generate_subscripts(observations, 1) - 1 AS idx, unnest(observations) AS e
  FROM observation_payloads
),
usable AS (
  SELECT response_id, series_id, fetched_at, CAST(idx AS INTEGER) AS idx,
         CAST(try_strptime(e.date, '%Y-%m-%d') AS DATE) AS obs_date,
         TRY_CAST(e.value AS DOUBLE) AS obs_value
  FROM obs_exploded
  WHERE regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(e.date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
