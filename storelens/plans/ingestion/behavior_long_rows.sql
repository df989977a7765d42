-- The long rows without their JSON text, whose formatting is not fixed.
-- uses: kept_elements, element_fields
WITH numbers AS (
    SELECT response_id, block_index, row_index,
           list(key ORDER BY key) AS names, list(number ORDER BY key) AS amounts
    FROM element_fields
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT response_id, block_index, row_index, store_id, snapshot_id, query_pack, metric_name, raw_url,
       canonical_url, raw_device, device, channel, traffic_source, medium, campaign, country_region, os, browser,
       coalesce(names, []) AS numeric_names, coalesce(amounts, []) AS numeric_values
FROM kept_elements LEFT JOIN numbers USING (response_id, block_index, row_index)
