-- uses: source_coverage, aligned_window
WITH feeds AS (
    SELECT *, min(first_date) OVER store AS earliest, max(last_date) OVER store AS latest,
           count(seen) OVER store AS feeds_seen, count(first_date) OVER store AS feeds_dated
    FROM source_coverage
    ANTI JOIN aligned_window USING (store_id)
    LEFT JOIN (SELECT DISTINCT store_id, feed, true AS seen FROM stored_metrics) USING (store_id, feed)
    WINDOW store AS (PARTITION BY store_id)
)
SELECT store_id, feed,
       CASE WHEN feeds_seen < 4 THEN 'feed_missing' WHEN feeds_dated < 4 THEN 'feed_without_dates'
            ELSE 'no_14_day_run' END AS reason,
       covered_days,
       coalesce(list_filter(generate_series(least(earliest, latest - 13), latest, INTERVAL 1 DAY)::DATE[],
                            lambda day: NOT list_contains(covered_dates, day)), []) AS missing_dates
FROM feeds
