-- uses: kept_elements
SELECT store_id, snapshot_id, query_pack, canonical_url, device, channel, traffic_source, medium, campaign,
       country_region, arg_min_null(raw_url, place) AS raw_url,
       arg_max(number, place) FILTER (measure = 'total_sessions') AS total_sessions,
       arg_max(number, place) FILTER (measure = 'dead_click_count') AS dead_click_count,
       arg_max(number, place) FILTER (measure = 'rage_click_count') AS rage_click_count,
       arg_max(number, place) FILTER (measure = 'error_click_count') AS error_click_count,
       arg_max(number, place) FILTER (measure = 'script_error_count') AS script_error_count,
       arg_max(number, place) FILTER (measure = 'quickback_click_count') AS quickback_click_count,
       arg_max(number, place) FILTER (measure = 'excessive_scroll_count') AS excessive_scroll_count,
       arg_max(number, place) FILTER (measure = 'average_scroll_depth') AS average_scroll_depth,
       arg_max(number, place) FILTER (measure = 'active_time_seconds') AS active_time_seconds
FROM kept_elements
WHERE clean
GROUP BY ALL
