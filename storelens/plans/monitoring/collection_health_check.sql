-- uses: judged_fetches, judged_responses
WITH deliveries AS (
    SELECT store_id, run_id, if(good, feed, NULL) AS feed FROM judged_fetches
    UNION
    SELECT store_id, run_id, if(verdict = 'usable' AND requested IS NOT NULL, 'behavior', NULL) FROM judged_responses
), days AS (
    SELECT store_id, left(run_id, 10)::DATE AS check_date, count(*) AS tries, arg_min(feeds, run_id) AS at_first,
           flatten(list(delivered)) AS delivered,
           left(max(run_id), 19)::TIMESTAMP - left(min(run_id), 19)::TIMESTAMP AS waited
    FROM (SELECT store_id, run_id, count(feed) AS feeds, list(feed) AS delivered FROM deliveries GROUP BY ALL)
    GROUP BY ALL
), expected AS (
    SELECT store_id,
           unnest((SELECT generate_series(left(min(run_id), 10)::DATE, left(max(run_id), 10)::DATE, INTERVAL 1 DAY)
                   FROM feed_runs))::DATE AS check_date
    FROM stores
)
SELECT store_id, check_date, coalesce(tries, 0) AS runs,
       list_filter(['behavior', 'ga4', 'google_ads', 'gsc', 'shopify'],
                   lambda feed: list_contains(delivered, feed) IS NOT TRUE) AS missing,
       CASE WHEN runs = 0 THEN 'no_run' WHEN at_first = 5 THEN 'healthy' WHEN len(missing) = 0 THEN 'recovered'
            WHEN waited >= INTERVAL 4 HOURS THEN 'notify' ELSE 'retry_due' END AS verdict
FROM expected LEFT JOIN days USING (store_id, check_date)
