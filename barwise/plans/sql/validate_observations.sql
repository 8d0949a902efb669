WITH ex AS (SELECT response_id, series_id, generate_subscripts(observations, 1) - 1 AS idx, unnest(observations) AS e
            FROM observation_payloads),
el AS (SELECT response_id, series_id, CAST(idx AS INTEGER) AS idx, e.date AS d, e.value AS v FROM ex)
SELECT response_id, series_id, CAST(NULL AS INTEGER) AS "index", 'no_observations' AS reason
FROM observation_payloads WHERE observations IS NULL
UNION ALL
SELECT response_id, series_id, idx, 'bad_date' FROM el
WHERE NOT coalesce(regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL, false)
UNION ALL
SELECT response_id, series_id, idx, 'missing_value' FROM el WHERE v IS NULL OR v = '.' OR v = ''
UNION ALL
SELECT response_id, series_id, idx, 'bad_value' FROM el
WHERE NOT (v IS NULL OR v = '.' OR v = '')
  AND NOT regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
