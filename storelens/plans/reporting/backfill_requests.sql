-- uses: covered_days, business_feeds
WITH covered AS (
    SELECT store_id, unnest(feeds) AS feed, metric_date FROM covered_days
), spans AS (
    SELECT store_id, max(metric_date) AS latest_date, least(min(metric_date), max(metric_date) - 13) AS first_date
    FROM covered
    GROUP BY store_id
), expected AS (
    SELECT store_id, feed, latest_date, first_date + unnest(range(latest_date - first_date + 1))::INT AS metric_date
    FROM spans, business_feeds
), missing AS (
    SELECT *, metric_date - (row_number() OVER (PARTITION BY store_id, feed ORDER BY metric_date))::INT AS stretch
    FROM expected ANTI JOIN covered USING (store_id, feed, metric_date)
)
SELECT store_id, feed, min(metric_date) AS first_date, max(metric_date) AS last_date, count(*)::INT AS missing_days,
       bool_or(latest_date - metric_date < 14) AS delays_report
FROM missing
GROUP BY store_id, feed, stretch
