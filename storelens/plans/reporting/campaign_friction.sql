-- uses: named_facts
SELECT store_id, traffic_source, medium, campaign, count(DISTINCT snapshot_id) AS snapshots,
       sum(COLUMNS('^(sessions|.*_clicks|script_errors|quickbacks)$')),
       sum(dead_clicks + rage_clicks + error_clicks + script_errors + quickbacks) / nullif(sum(sessions), 0)
           AS friction_rate,
       sum(average_scroll_depth * sessions) FILTER (sessions > 0)
           / sum(sessions) FILTER (sessions > 0 AND average_scroll_depth IS NOT NULL) AS scroll_depth,
       sum(active_time_seconds * sessions) FILTER (sessions > 0)
           / sum(sessions) FILTER (sessions > 0 AND active_time_seconds IS NOT NULL) AS active_time
FROM named_facts
WHERE query_pack = 'source_medium_campaign'
GROUP BY ALL
