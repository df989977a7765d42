-- uses: severe_days, named_facts
WITH pages AS (
    SELECT store_id, snapshot_date, measure, canonical_url AS top_url, sum(events) AS top_url_count
    FROM named_facts
    UNPIVOT (events FOR measure IN (error_clicks, script_errors, rage_clicks, dead_clicks, quickbacks))
    WHERE query_pack = 'url_device_channel' AND canonical_url <> ''
    GROUP BY ALL
    HAVING sum(events) > 0
)
SELECT *
FROM severe_days LEFT JOIN pages USING (store_id, snapshot_date, measure)
QUALIFY row_number() OVER (PARTITION BY store_id, snapshot_date, measure ORDER BY top_url_count DESC, top_url) = 1
