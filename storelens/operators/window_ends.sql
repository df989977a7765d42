-- Every date that ends 14 consecutive dates covered by all four feeds.
-- uses: covered_days
SELECT store_id, metric_date AS current_end
FROM covered_days
WHERE len(feeds) = 4
QUALIFY count(*) OVER (PARTITION BY store_id ORDER BY metric_date RANGE INTERVAL 13 DAYS PRECEDING) = 14
