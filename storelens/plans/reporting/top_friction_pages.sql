-- uses: named_facts, aligned_window
WITH slices AS (
    SELECT store_id, canonical_url, device, channel, sum(tenths) / 10 AS score,
           sum(COLUMNS('^(sessions|.*_clicks|script_errors|quickbacks)$'))
    FROM named_facts JOIN aligned_window USING (store_id)
    WHERE query_pack = 'url_device_channel' AND canonical_url <> ''
      AND snapshot_date BETWEEN current_start AND current_end
    GROUP BY ALL
)
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id
                           ORDER BY score DESC, sessions DESC, canonical_url, device, channel NULLS LAST))::INT
           AS page_rank,
       * EXCLUDE (store_id),
       dead_clicks / nullif(sessions, 0) AS dead_click_rate, rage_clicks / nullif(sessions, 0) AS rage_click_rate,
       error_clicks / nullif(sessions, 0) AS error_click_rate,
       script_errors / nullif(sessions, 0) AS script_error_rate
FROM slices
QUALIFY page_rank <= 10
