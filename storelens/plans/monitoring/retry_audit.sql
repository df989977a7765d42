-- uses: judged_responses
WITH requests AS (
    SELECT store_id, run_id, query_pack, count(*) AS attempts,
           first(http_status ORDER BY fetched_at, response_id) AS first_status,
           bool_or(verdict = 'usable') AS is_answered
    FROM judged_responses
    WHERE requested IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN first_status < 500 THEN 'needless_retry'
               WHEN attempts > 2 THEN 'too_many_attempts'
               WHEN attempts = 1 THEN 'retry_missed'
               WHEN is_answered THEN 'recovered'
               ELSE 'retry_failed' END AS finding
FROM requests
WHERE attempts > 1 OR first_status >= 500
