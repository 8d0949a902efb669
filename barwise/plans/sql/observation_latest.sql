WITH {usable_observations}
SELECT series_id, obs_date AS date, obs_value AS value, response_id, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, response_id DESC, idx DESC) AS rn
      FROM usable)
WHERE rn = 1
