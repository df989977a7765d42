-- uses: ledger_scan
SELECT store_id, run_id, query_pack, seq, attempt, status, truncation_risk, response_hash, row_count, error_text,
       count(*) OVER request AS entries
FROM ledger_scan
WHERE run_id <> '' AND query_pack <> ''
WINDOW request AS (PARTITION BY store_id, run_id, query_pack)
QUALIFY seq = max(seq) OVER request
