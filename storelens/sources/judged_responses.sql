-- Each behavior response once, with its verdict and snapshot. `requested` is null for an unknown pack.
-- uses: store_clocks, known_packs
SELECT r.*, requested,
       CASE WHEN http_status <> 200 OR coalesce(body, '') = '' THEN 'http_failure'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN NOT regexp_matches(body, '^\s*\[') THEN 'invalid_payload'
            ELSE 'usable' END AS verdict,
       to_minutes(if(c.store_id IS NULL, 0, c.anchor)) AS shift,
       date_trunc('day', left(run_id, 19)::TIMESTAMP - shift) + shift AS snapshot_at,
       strftime(snapshot_at, '%Y-%m-%dT%H:%M:%SZ') AS snapshot_id
FROM (SELECT DISTINCT * FROM behavior_responses) r
LEFT JOIN known_packs p ON p.query_pack = r.query_pack
LEFT JOIN store_clocks c ON c.store_id = r.store_id
