-- uses: named_facts, aligned_window
WITH weeks AS (
    SELECT store_id, canonical_url,
           sum(sessions) FILTER (snapshot_date >= current_start) AS new_sessions,
           sum(sessions) FILTER (snapshot_date < current_start) AS old_sessions,
           sum(tenths) FILTER (snapshot_date >= current_start) AS new_tenths,
           sum(tenths) FILTER (snapshot_date < current_start) AS old_tenths
    FROM named_facts JOIN aligned_window USING (store_id)
    WHERE query_pack = 'url_device_channel' AND canonical_url <> ''
      AND snapshot_date BETWEEN previous_start AND current_end
    GROUP BY ALL
)
SELECT store_id, canonical_url,
       coalesce(new_sessions, 0) AS current_sessions, coalesce(old_sessions, 0) AS previous_sessions,
       coalesce(new_tenths, 0) / 10 AS current_score, coalesce(old_tenths, 0) / 10 AS previous_score,
       new_tenths / nullif(10 * new_sessions, 0) AS current_intensity,
       old_tenths / nullif(10 * old_sessions, 0) AS previous_intensity,
       CASE WHEN old_sessions IS NULL THEN 'new' WHEN new_sessions IS NULL THEN 'gone'
            WHEN current_intensity > previous_intensity THEN 'worse'
            WHEN current_intensity < previous_intensity THEN 'better'
            WHEN current_intensity = previous_intensity THEN 'same' ELSE 'unknown' END AS trend
FROM weeks
