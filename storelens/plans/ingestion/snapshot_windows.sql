-- uses: judged_responses
SELECT store_id, run_id, snapshot_id, replace(snapshot_id, ':', '-') AS folder_key,
       timezone('UTC', snapshot_at - INTERVAL 1 DAY) AS window_start, timezone('UTC', snapshot_at) AS window_end,
       row_number() OVER (PARTITION BY store_id, snapshot_id ORDER BY run_id) > 1 AS is_rerun
FROM (SELECT DISTINCT store_id, run_id, snapshot_id, snapshot_at FROM judged_responses)
WHERE snapshot_id IS NOT NULL
