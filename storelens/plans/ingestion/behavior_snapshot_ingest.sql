-- uses: judged_responses, snapshot_manifest, kept_elements, behavior_facts
WITH requests AS (
    SELECT store_id, snapshot_id, query_pack, count(*) AS responses
    FROM judged_responses
    WHERE requested IS NOT NULL AND snapshot_id IS NOT NULL
    GROUP BY ALL
), long_rows AS (
    SELECT response_id, count(*) AS elements FROM kept_elements WHERE clean GROUP BY ALL
), facts AS (
    SELECT store_id, snapshot_id, query_pack, count(*) AS cells, sum(total_sessions) AS visits
    FROM behavior_facts
    GROUP BY ALL
)
SELECT store_id, snapshot_id, query_pack, responses, response_id,
       CASE WHEN response_id IS NULL THEN 'failed' WHEN truncation_risk THEN 'partial'
            WHEN schema_mismatch THEN 'schema_mismatch' ELSE 'stored' END AS outcome,
       coalesce(elements, 0) AS metric_rows, coalesce(cells, 0) AS fact_rows, coalesce(visits, 0) AS sessions
FROM requests
LEFT JOIN snapshot_manifest USING (store_id, snapshot_id, query_pack)
LEFT JOIN long_rows USING (response_id)
LEFT JOIN facts USING (store_id, snapshot_id, query_pack)
