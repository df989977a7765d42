-- uses: snapshot_manifest, kept_elements, snapshot_replace, daily_metrics_upsert
WITH counted AS (
    SELECT store_id, 'snapshots' AS table_name, false AS is_old
    FROM snapshot_manifest
    WHERE NOT truncation_risk AND NOT schema_mismatch
    UNION ALL SELECT store_id, 'metric_rows', false FROM kept_elements WHERE clean
    UNION ALL SELECT store_id, 'behavior_facts', false FROM snapshot_replace
    UNION ALL SELECT store_id, 'behavior_facts', true FROM stored_facts
    UNION ALL SELECT store_id, 'daily_metrics', false FROM daily_metrics_upsert
    UNION ALL SELECT store_id, 'daily_metrics', true FROM stored_metrics
), expected AS (
    SELECT store_id, unnest(['snapshots', 'metric_rows', 'behavior_facts', 'daily_metrics']) AS table_name
    FROM stores
)
SELECT store_id, table_name, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS row_count
FROM expected LEFT JOIN counted USING (store_id, table_name)
GROUP BY ALL
