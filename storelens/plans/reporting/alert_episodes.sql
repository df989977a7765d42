-- uses: severe_days, named_facts
WITH alerts AS (
    SELECT *, snapshot_date - (row_number() OVER (PARTITION BY store_id, measure ORDER BY snapshot_date))::INT
                  AS episode
    FROM severe_days
), latest AS (
    SELECT store_id, max(snapshot_date) AS latest_date
    FROM named_facts
    WHERE query_pack = 'url_device_channel'
    GROUP BY ALL
)
SELECT store_id, measure, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*)::INT AS alert_days, sum(sessions) AS sessions, sum(event_count) AS event_count,
       max(rate) AS peak_rate, first(snapshot_date ORDER BY rate DESC, snapshot_date) AS peak_date,
       max(snapshot_date) = max(latest_date) AS is_open
FROM alerts JOIN latest USING (store_id)
GROUP BY store_id, measure, episode
