-- The fetch manifests without their fingerprints, whose values are not fixed.
-- uses: judged_fetches, business_feeds, yielded_days
-- uses: order_records, traffic_raw_archive, search_raw_archive, ad_group_rows
WITH raw AS (
    SELECT store_id, 'shopify' AS feed, run_id, count(*) AS raw_rows FROM order_records GROUP BY ALL
    UNION ALL SELECT store_id, 'ga4', run_id, count(*) FROM traffic_raw_archive GROUP BY ALL
    UNION ALL SELECT store_id, 'gsc', run_id, count(*) FROM search_raw_archive GROUP BY ALL
    UNION ALL SELECT store_id, 'google_ads', run_id, count(*) FROM ad_group_rows GROUP BY ALL
), days AS (
    SELECT store_id, feed, run_id, status, count(*) AS days,
           min(metric_date) AS first_date, max(metric_date) AS last_date
    FROM yielded_days
    GROUP BY ALL
)
SELECT store_id, feed, run_id, dataset, if(good, coalesce(status, 'complete'), 'failed') AS status,
       if(good, coalesce(raw_rows, 0), NULL) AS raw_row_count,
       if(good, coalesce(days.days, 0), NULL) AS daily_metric_count, first_date, last_date
FROM judged_fetches
JOIN business_feeds USING (feed)
LEFT JOIN raw USING (store_id, feed, run_id)
LEFT JOIN days USING (store_id, feed, run_id)
