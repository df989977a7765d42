-- uses: severe_days, named_facts
WITH expected AS (
    SELECT store_id, unnest((SELECT generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)
                             FROM named_facts))::DATE AS snapshot_date
    FROM stores
), days AS (
    SELECT store_id, snapshot_date, sum(sessions) AS visits
    FROM named_facts
    WHERE query_pack = 'url_device_channel'
    GROUP BY ALL
), findings AS (
    SELECT store_id, snapshot_date, list(measure ORDER BY place) AS names, list(rate ORDER BY place) AS rates
    FROM (
        SELECT *, list_position(['error_clicks', 'script_errors', 'rage_clicks', 'dead_clicks', 'quickbacks'],
                                measure) AS place
        FROM severe_days
    )
    GROUP BY ALL
)
SELECT store_id, snapshot_date, coalesce(visits, 0) AS sessions,
       if(visits <> 0, 'available', 'evidence_unavailable') AS status,
       coalesce(names, []) AS anomalies, coalesce(rates, []) AS anomaly_rates
FROM expected
LEFT JOIN days USING (store_id, snapshot_date)
LEFT JOIN findings USING (store_id, snapshot_date)
