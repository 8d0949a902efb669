WITH {usable_observations},
per_resp AS (
  SELECT series_id, obs_date, response_id, fetched_at, arg_max(obs_value, idx) AS v
  FROM usable GROUP BY series_id, obs_date, response_id, fetched_at
),
ranked AS (
  SELECT *,
         first_value(v) OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at, response_id) AS fv,
         first_value(v) OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, response_id DESC) AS lv
  FROM per_resp
)
SELECT series_id, obs_date AS date, any_value(fv) AS first_value, any_value(lv) AS latest_value,
       CAST(count(DISTINCT v) AS BIGINT) AS distinct_values, CAST(count(*) AS BIGINT) AS vintages
FROM ranked GROUP BY series_id, obs_date
HAVING count(DISTINCT v) >= 2
