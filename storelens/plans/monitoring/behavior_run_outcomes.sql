-- uses: judged_responses, snapshot_manifest, store_clocks
WITH packs AS (
    SELECT r.store_id, r.run_id, r.snapshot_id, r.query_pack, count(*) AS tries,
           count(m.response_id) AS kept, count(*) FILTER (NOT (truncation_risk OR schema_mismatch)) AS clean,
           NOT bool_or(verdict = 'usable') AS failed
    FROM judged_responses r
    LEFT JOIN snapshot_manifest m ON m.response_id = r.response_id
    WHERE r.requested IS NOT NULL AND r.snapshot_id IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT r.store_id, r.run_id, to_minutes(if(c.store_id IS NULL, 0, c.anchor)) AS shift,
           strftime(date_trunc('day', left(run_id, 19)::TIMESTAMP - shift) + shift, '%Y-%m-%dT%H:%M:%SZ') AS snapshot_id
    FROM (SELECT store_id, run_id FROM feed_runs UNION SELECT store_id, run_id FROM behavior_responses) r
    LEFT JOIN store_clocks c ON c.store_id = r.store_id
)
SELECT store_id, run_id, snapshot_id, coalesce(sum(tries), 0)::BIGINT AS requests,
       coalesce(sum(tries - 1), 0)::BIGINT AS retries,
       count(*) FILTER (kept = 1) AS successful_packs, count(*) FILTER (clean = 1) AS clean_packs,
       count(*) FILTER (failed) AS failed_packs, 4 - count(*) FILTER (failed OR kept = 1) AS skipped_packs
FROM runs LEFT JOIN packs USING (store_id, run_id, snapshot_id)
WHERE snapshot_id IS NOT NULL
GROUP BY ALL
