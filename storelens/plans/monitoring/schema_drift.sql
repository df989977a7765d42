-- uses: judged_responses, element_fields
WITH seen AS (
    SELECT response_id, list(DISTINCT dimension) AS observed,
           list_sort(list(DISTINCT key) FILTER (dimension IS NULL AND NOT is_numeric)) AS strange
    FROM element_fields
    GROUP BY ALL
), compared AS (
    SELECT *, list_filter(requested, lambda name: list_contains(observed, name) IS NOT TRUE) AS missing_dimensions
    FROM judged_responses LEFT JOIN seen USING (response_id)
    WHERE verdict = 'usable' AND requested IS NOT NULL
)
SELECT response_id, store_id, query_pack, len(missing_dimensions) > 0 AS schema_mismatch, missing_dimensions,
       coalesce(strange, []) AS unknown_keys
FROM compared
