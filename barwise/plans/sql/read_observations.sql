WITH {usable_observations}
SELECT response_id, series_id, fetched_at, CAST(idx AS INTEGER) AS "index",
       e.realtime_start AS realtime_start, e.realtime_end AS realtime_end, e.date AS date, e.value AS value
FROM obs_exploded
