WITH {current_bars},
chosen AS (
  SELECT response_id FROM observation_payloads
  WHERE series_id = 'UNEMP_RATE' AND observations IS NOT NULL
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
),
obs AS (SELECT unnest(observations) AS e FROM observation_payloads WHERE response_id IN (SELECT response_id FROM chosen)),
valid AS (
  SELECT CAST(try_strptime(e.date, '%Y-%m-%d') AS DATE) AS d, e.value AS v FROM obs
  WHERE regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(e.date, '%Y-%m-%d') IS NOT NULL
)
SELECT d AS date, v AS value, CAST(isodow(d) AS INTEGER) AS weekday
FROM valid WHERE d NOT IN (SELECT date FROM cur)
