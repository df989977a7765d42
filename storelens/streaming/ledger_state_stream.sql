-- uses: ledger_latest
SELECT DISTINCT store_id, run_id, query_pack, seq, appended_at, attempt, status, truncation_risk, row_count
FROM ledger_latest JOIN ledger_lines USING (store_id, seq)
