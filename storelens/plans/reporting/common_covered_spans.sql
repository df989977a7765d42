-- uses: covered_days
WITH common AS (
    SELECT store_id, metric_date,
           metric_date - (row_number() OVER (PARTITION BY store_id ORDER BY metric_date))::INT AS span
    FROM covered_days
    WHERE len(feeds) = 4
)
SELECT store_id, min(metric_date) AS span_start, max(metric_date) AS span_end, count(*)::INT AS span_days,
       count(*) >= 14 AS reportable
FROM common
GROUP BY store_id, span
