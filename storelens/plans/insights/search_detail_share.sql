-- uses: dated_search
WITH totals AS (
    SELECT store_id, metric_date, run_id, sum(clicks) AS total_clicks, sum(shown) AS total_impressions
    FROM dated_search
    WHERE record_type = 'daily_total' AND is_current
    GROUP BY ALL
), explained AS (
    SELECT totals.*, count(record_type) AS detail_rows, coalesce(sum(clicks), 0) AS detail_clicks,
           coalesce(sum(shown), 0) AS detail_impressions
    FROM totals
    LEFT JOIN (SELECT * FROM dated_search WHERE record_type = 'detail') USING (store_id, metric_date, run_id)
    GROUP BY ALL
)
SELECT *, detail_clicks / nullif(total_clicks, 0) AS click_share,
       detail_impressions / nullif(total_impressions, 0) AS impression_share
FROM explained
