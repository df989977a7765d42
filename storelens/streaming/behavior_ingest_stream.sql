-- uses: behavior_snapshot_ingest, behavior_facts
WITH errors AS (
    SELECT store_id, snapshot_id, query_pack, sum(error_click_count) AS clicks FROM behavior_facts GROUP BY ALL
), known AS (
    SELECT DISTINCT store_id, snapshot_id, query_pack, true AS skipped FROM stored_facts
)
SELECT store_id, snapshot_id, query_pack, response_id, if(skipped, 'skipped', outcome) AS outcome,
       if(skipped, 0, fact_rows) AS fact_rows, if(skipped, 0, sessions) AS sessions,
       if(skipped, 0, coalesce(clicks, 0)) AS error_clicks
FROM behavior_snapshot_ingest
LEFT JOIN errors USING (store_id, snapshot_id, query_pack)
LEFT JOIN known USING (store_id, snapshot_id, query_pack)
WHERE response_id IS NOT NULL
