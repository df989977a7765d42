-- uses: behavior_facts, current_search_details, last_seen_orders, page_addresses
WITH behavior AS (
    SELECT store_id, canonical_url, coalesce(sum(total_sessions), 0) AS sessions,
           sum(list_sum([0, 2 * error_click_count, 2 * script_error_count, 1.5 * dead_click_count,
                         rage_click_count, 1.2 * quickback_click_count])) AS friction_score
    FROM behavior_facts
    WHERE query_pack = 'url_device_channel'
    GROUP BY ALL
), demand AS (
    SELECT store_id, canonical_url, sum(clicks) AS seo_clicks, sum(shown) AS seo_impressions
    FROM current_search_details
    GROUP BY ALL
), sales AS (
    SELECT store_id, canonical_url, count(*) AS orders, sum(total_price) AS revenue
    FROM last_seen_orders JOIN page_addresses ON address = landing_site
    GROUP BY ALL
)
SELECT *
FROM behavior FULL JOIN demand USING (store_id, canonical_url) FULL JOIN sales USING (store_id, canonical_url)
WHERE canonical_url <> ''
