-- uses: named_facts, aligned_window
WITH sums AS (
    SELECT w.store_id, coalesce(sum(COLUMNS('^(sessions|.*_clicks|script_errors|quickbacks|excessive_scrolls)$')), 0)
    FROM aligned_window w
    LEFT JOIN named_facts f ON f.store_id = w.store_id AND query_pack = 'url_device_channel'
                           AND snapshot_date BETWEEN current_start AND current_end
    GROUP BY ALL
)
SELECT store_id, if(sessions <> 0, 'available', 'evidence_unavailable') AS status, * EXCLUDE (store_id),
       dead_clicks / nullif(sessions, 0) AS dead_click_rate, rage_clicks / nullif(sessions, 0) AS rage_click_rate,
       error_clicks / nullif(sessions, 0) AS error_click_rate,
       script_errors / nullif(sessions, 0) AS script_error_rate, quickbacks / nullif(sessions, 0) AS quickback_rate
FROM sums
