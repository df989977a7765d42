SELECT store_id, seq, entry ->> '$.run_id' AS run_id, entry ->> '$.query_pack' AS query_pack,
       json_extract(entry, '$.dimensions')::VARCHAR[] AS dimensions, (entry ->> '$.attempt')::INT AS attempt,
       entry ->> '$.status' AS status, (entry ->> '$.truncation_risk')::BOOLEAN AS truncation_risk,
       entry ->> '$.response_hash' AS response_hash, (entry ->> '$.row_count')::BIGINT AS row_count,
       entry ->> '$.error' AS error_text
FROM (SELECT DISTINCT store_id, seq, if(json_valid(line_text), line_text, NULL) AS entry FROM ledger_lines)
WHERE json_type(entry) = 'OBJECT'
