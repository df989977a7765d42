-- uses: aligned_window, named_facts
WITH days AS (
    SELECT store_id, current_start, current_end, snapshot_date, coalesce(sum(sessions), 0) AS seen
    FROM (SELECT *, current_start + unnest(range(7))::INT AS snapshot_date FROM aligned_window)
    LEFT JOIN (FROM named_facts WHERE query_pack = 'url_device_channel') USING (store_id, snapshot_date)
    GROUP BY ALL
)
SELECT store_id, current_start, current_end, (count(*) FILTER (seen <> 0))::INT AS evidence_days,
       list_sort(list_distinct(list(if(seen = 0, snapshot_date, NULL)))) AS missing_dates,
       sum(seen) AS sessions, max(seen) / nullif(sum(seen), 0) AS busiest_day_share
FROM days
GROUP BY ALL
