-- uses: page_soundness, dated_traffic, dated_search, dated_ads, known_packs, business_feeds
WITH landed AS (
    SELECT 'order_pages' AS table_name, store_id, run_id, feed IS NOT NULL AS listed, error_text IS NULL AS good,
           if(sound, NULL, 'unsound_page') AS fault
    FROM order_pages
    JOIN page_soundness USING (store_id, run_id, page_no)
    LEFT JOIN (SELECT * FROM feed_runs WHERE feed = 'shopify') USING (store_id, run_id)
    UNION ALL
    SELECT table_name, store_id, run_id, listed, good,
           CASE WHEN in_range IS NULL THEN 'no_date' WHEN NOT in_range THEN 'out_of_range' END
    FROM (
        SELECT 'traffic_rows' AS table_name, store_id, run_id, listed, good, in_range FROM dated_traffic
        UNION ALL SELECT 'search_rows', store_id, run_id, listed, good, in_range FROM dated_search
        UNION ALL SELECT 'ad_rows', store_id, run_id, listed, good, in_range FROM dated_ads
    )
), findings AS (
    SELECT table_name, store_id, run_id,
           unnest([fault, CASE WHEN NOT listed THEN 'unlisted_fetch' WHEN NOT good THEN 'broken_fetch' END]) AS reason
    FROM landed
    UNION ALL
    SELECT 'behavior_responses', store_id, run_id, 'unknown_pack'
    FROM behavior_responses ANTI JOIN known_packs USING (query_pack)
    UNION ALL
    SELECT 'stored_metrics', store_id, run_id, 'unknown_feed' FROM stored_metrics ANTI JOIN business_feeds USING (feed)
    UNION ALL
    SELECT 'stored_metrics', store_id, run_id, 'bad_status'
    FROM stored_metrics
    WHERE status NOT IN ('complete', 'valid_zero')
)
SELECT *, count(*) AS row_count FROM findings WHERE reason IS NOT NULL GROUP BY ALL
