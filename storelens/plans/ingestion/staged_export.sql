-- uses: yielded_days, kept_elements
SELECT store_id, replace(export_key, ':', '-') AS export_key, count(*) AS row_count
FROM (
    SELECT store_id, feed || '/run_id=' || run_id AS export_key FROM yielded_days
    UNION ALL
    SELECT store_id, 'behavior/snapshot_id=' || snapshot_id || '/query_pack=' || query_pack
    FROM kept_elements
    WHERE clean
)
GROUP BY ALL
