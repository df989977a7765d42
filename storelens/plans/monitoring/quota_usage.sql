-- uses: ledger_latest
SELECT *, greatest(10 - requests, 0) AS remaining, requests >= 10 AS exhausted
FROM (
    SELECT store_id, left(run_id, 10) AS utc_date, count(*) AS packs, sum(coalesce(attempt, 1))::BIGINT AS requests
    FROM ledger_latest
    WHERE status IN ('reserved', 'success', 'partial', 'failed', 'schema_mismatch')
    GROUP BY ALL
)
