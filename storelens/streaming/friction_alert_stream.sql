-- uses: behavior_facts
WITH days AS (
    SELECT store_id, left(snapshot_id, 10)::DATE AS snapshot_date, sum(total_sessions) AS sessions,
           sum(error_click_count) AS error_clicks, sum(script_error_count) AS script_errors,
           sum(rage_click_count) AS rage_clicks, sum(dead_click_count) AS dead_clicks,
           sum(quickback_click_count) AS quickbacks
    FROM behavior_facts
    WHERE query_pack = 'url_device_channel'
    GROUP BY ALL
)
SELECT store_id, snapshot_date, measure, sessions, event_count, event_count / sessions AS rate
FROM days UNPIVOT (event_count FOR measure IN (error_clicks, script_errors, rage_clicks, dead_clicks, quickbacks))
WHERE sessions >= 50 AND 10 * event_count >= sessions
