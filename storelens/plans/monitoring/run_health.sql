-- uses: judged_fetches
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, feed ORDER BY run_id) AS place FROM judged_fetches
), streaks AS (
    SELECT *, place - max(if(good, place, 0)) OVER (PARTITION BY store_id, feed ORDER BY run_id) AS streak
    FROM numbered
), expected AS (
    SELECT store_id, unnest(['shopify', 'ga4', 'google_ads', 'gsc']) AS feed FROM stores
)
SELECT store_id, feed,
       CASE arg_max(good, run_id) WHEN true THEN 'ok' WHEN false THEN 'failing' ELSE 'not_configured' END AS state,
       count(run_id) AS fetches, count(*) FILTER (NOT good) AS failed_fetches,
       coalesce(max(streak), 0) AS longest_failure_streak, max(run_id) FILTER (good) AS last_good_run_id,
       arg_max(error_text, run_id) AS last_error,
       floor(max(epoch(landed_at) - epoch(left(run_id, 19)::TIMESTAMP)))::BIGINT AS max_delay_seconds
FROM expected LEFT JOIN streaks USING (store_id, feed)
GROUP BY ALL
