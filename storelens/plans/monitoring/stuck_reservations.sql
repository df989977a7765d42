-- uses: ledger_state_stream, judged_responses, store_clocks
SELECT store_id, run_id AS snapshot_id, query_pack, coalesce(attempt, 1) AS attempts, appended_at AS reserved_at,
       responses,
       CASE WHEN store_id IN (SELECT store_id FROM store_clocks WHERE anchor IS NULL) THEN 'invalid_anchor'
            WHEN responses = 0 THEN 'unanswered' ELSE 'retry_unanswered' END AS reason
FROM (
    SELECT *, (
        SELECT count(*) FROM judged_responses r
        WHERE r.store_id = l.store_id AND r.snapshot_id = l.run_id AND r.query_pack = l.query_pack
    ) AS responses
    FROM ledger_state_stream l
)
WHERE status = 'reserved' AND (responses = 0 OR responses < attempt)
