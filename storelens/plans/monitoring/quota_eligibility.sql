-- uses: ledger_latest, quota_usage, known_packs
WITH wanted AS (
    SELECT *, left(run_id, 10) AS utc_date, unnest([1, 2, 3, 4]) AS pack_no
    FROM (SELECT DISTINCT store_id, run_id FROM ledger_latest)
), queued AS (
    SELECT *, seq IS NULL OR (status = 'failed' AND coalesce(attempt, 1) < 2) IS TRUE AS eligible,
           coalesce(requests, 0)
               + count(*) FILTER (eligible) OVER (PARTITION BY store_id, utc_date ORDER BY run_id, pack_no) AS used
    FROM wanted
    JOIN known_packs USING (pack_no)
    LEFT JOIN ledger_latest USING (store_id, run_id, query_pack)
    LEFT JOIN quota_usage USING (store_id, utc_date)
)
SELECT store_id, run_id, query_pack,
       CASE WHEN NOT eligible THEN 'skipped' WHEN used > 10 THEN 'over_quota' ELSE 'reserved' END AS decision,
       if(decision = 'reserved', coalesce(attempt, 0) + 1, NULL) AS next_attempt,
       if(decision = 'reserved', used, NULL) AS usage_after
FROM queued
