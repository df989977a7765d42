-- uses: judged_responses, response_blocks, schema_drift
WITH kept AS (
    SELECT * FROM judged_responses
    WHERE verdict = 'usable' AND requested IS NOT NULL AND snapshot_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, snapshot_id, query_pack ORDER BY fetched_at, response_id) = 1
), metrics AS (
    SELECT response_id, metric_name, arg_max(len(information), block_index) AS size
    FROM response_blocks
    GROUP BY ALL
), sizes AS (
    SELECT response_id, list(metric_name ORDER BY metric_name) AS names, list(size ORDER BY metric_name) AS lengths
    FROM metrics
    GROUP BY ALL
)
SELECT store_id, snapshot_id, query_pack, response_id,
       timezone('UTC', snapshot_at - INTERVAL 1 DAY) AS window_start, timezone('UTC', snapshot_at) AS window_end,
       sha256(body) AS response_hash, strlen(body) AS response_bytes,
       coalesce(names, []) AS metric_names, coalesce(lengths, []) AS metric_sizes,
       coalesce(list_sum(lengths), 0)::BIGINT AS row_count, coalesce(list_max(lengths), 0) AS largest_metric_rows,
       largest_metric_rows >= 1000 AS truncation_risk,
       if(truncation_risk, 'partial', 'complete') AS coverage_status, schema_mismatch
FROM kept
JOIN schema_drift USING (response_id, store_id, query_pack)
LEFT JOIN sizes USING (response_id)
