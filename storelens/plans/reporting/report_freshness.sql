-- uses: aligned_window, covered_days, business_feeds
WITH needed AS (
    SELECT store_id, latest_date, latest_date - unnest(range(14))::INT AS metric_date
    FROM (SELECT store_id, max(metric_date) AS latest_date FROM covered_days GROUP BY ALL)
), checks AS (
    SELECT store_id, latest_date, feed, list_contains(feeds, feed) IS NOT TRUE AS is_missing
    FROM needed LEFT JOIN covered_days USING (store_id, metric_date), business_feeds
)
SELECT store_id, current_end, latest_date, (latest_date - current_end)::INT AS days_behind,
       list_sort(list_distinct(list(if(is_missing, feed, NULL)))) AS lagging_feeds,
       count(*) FILTER (is_missing) AS missing_days
FROM aligned_window JOIN checks USING (store_id)
GROUP BY ALL
