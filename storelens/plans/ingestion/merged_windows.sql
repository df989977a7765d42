-- The last date of each store's aligned window once the landed feeds are loaded.
-- uses: daily_metrics_upsert, business_feeds
WITH common AS (
    SELECT store_id, metric_date
    FROM daily_metrics_upsert JOIN business_feeds USING (feed)
    WHERE status IN ('complete', 'valid_zero')
    GROUP BY ALL
    HAVING count(DISTINCT feed) = 4
), ends AS (
    SELECT * FROM common
    QUALIFY count(*) OVER (PARTITION BY store_id ORDER BY metric_date RANGE INTERVAL 13 DAYS PRECEDING) = 14
)
SELECT store_id, max(metric_date) AS current_end FROM ends GROUP BY ALL
