WITH r AS (SELECT DISTINCT ON (response_id) * FROM bar_payloads)
SELECT symbol, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(count(*) AS BIGINT) AS responses,
       CAST(sum(coalesce(len(results), 0)) AS BIGINT) AS bars,
       CAST(count(*) FILTER (WHERE results IS NULL) AS BIGINT) AS failed
FROM r GROUP BY 1, 2
