WITH dp AS (SELECT DISTINCT ON (response_id) * FROM bar_payloads),
ex AS (SELECT response_id, symbol, generate_subscripts(results, 1) - 1 AS idx, unnest(results) AS e FROM dp),
el AS (SELECT response_id, symbol, CAST(idx AS INTEGER) AS idx, e.v AS v, e.vw AS vw, e.o AS o, e.c AS c,
              e.h AS h, e.l AS l, e.t AS t, e.n AS n FROM ex)
SELECT response_id, symbol, CAST(NULL AS INTEGER) AS "index", 'no_results' AS reason FROM dp WHERE results IS NULL
UNION ALL
SELECT DISTINCT response_id, symbol, CAST(NULL AS INTEGER), 'unordered'
FROM (SELECT response_id, symbol, t,
             max(t) OVER (PARTITION BY response_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM el) WHERE t < prev_max
UNION ALL
SELECT response_id, symbol, idx, 'no_timestamp' FROM el WHERE t IS NULL
UNION ALL
SELECT response_id, symbol, idx, 'duplicate_t'
FROM (SELECT *, min(idx) OVER (PARTITION BY response_id, t) AS first_idx FROM el WHERE t IS NOT NULL)
WHERE idx > first_idx
UNION ALL
SELECT response_id, symbol, idx, 'missing_value' FROM el
WHERE v IS NULL OR vw IS NULL OR o IS NULL OR c IS NULL OR h IS NULL OR l IS NULL OR n IS NULL
UNION ALL
SELECT response_id, symbol, idx, 'bad_range' FROM el
WHERE l <= 0 OR h < l OR o < l OR o > h OR c < l OR c > h
