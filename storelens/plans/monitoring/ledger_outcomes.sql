-- uses: judged_responses, snapshot_manifest, ledger_latest
WITH last_responses AS (
    SELECT * FROM judged_responses
    WHERE requested IS NOT NULL AND snapshot_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, snapshot_id, query_pack
                               ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT store_id, snapshot_id, query_pack, coalesce(m.response_id, r.response_id) AS response_id,
       CASE WHEN l.seq IS NULL THEN 'unreserved' WHEN m.response_id IS NULL THEN 'failed'
            WHEN m.truncation_risk THEN 'partial' ELSE 'success' END AS status,
       l.attempt,
       if(l.seq IS NULL, NULL, coalesce(m.largest_metric_rows, l.row_count)) AS row_count,
       if(l.seq IS NULL, NULL, coalesce(m.response_hash, l.response_hash)) AS response_hash,
       if(l.seq IS NULL, NULL, coalesce(m.truncation_risk, l.truncation_risk)) AS truncation_risk,
       if(l.seq IS NOT NULL AND m.response_id IS NULL, r.verdict, NULL) AS failure
FROM last_responses r
LEFT JOIN snapshot_manifest m USING (store_id, snapshot_id, query_pack)
LEFT JOIN (SELECT *, run_id AS snapshot_id FROM ledger_latest) l USING (store_id, snapshot_id, query_pack)
