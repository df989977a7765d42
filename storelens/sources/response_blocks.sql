-- The blocks of the usable responses of known packs.
-- uses: judged_responses
SELECT response_id, store_id, query_pack, block_index::INT AS block_index,
       coalesce(block ->> '$.metricName', 'unknown') AS metric_name,
       json_extract(block, '$.information[*]') AS information
FROM (
    SELECT *, unnest(blocks) AS block, generate_subscripts(blocks, 1) - 1 AS block_index
    FROM (
        SELECT response_id, store_id, query_pack, json_extract(if(verdict = 'usable', body, '[]'), '$[*]') AS blocks
        FROM judged_responses
        WHERE requested IS NOT NULL
    )
)
WHERE json_type(block) = 'OBJECT' AND coalesce(json_type(block, '$.information'), 'NULL') IN ('ARRAY', 'NULL')
