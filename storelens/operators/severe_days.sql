-- Each store, date and measure that reaches the severe threshold.
-- uses: named_facts
SELECT store_id, snapshot_date, measure, sum(sessions) AS sessions, sum(events) AS event_count,
       sum(events) / sum(sessions) AS rate
FROM named_facts UNPIVOT (events FOR measure IN (error_clicks, script_errors, rage_clicks, dead_clicks, quickbacks))
WHERE query_pack = 'url_device_channel'
GROUP BY ALL
HAVING sum(sessions) >= 50 AND 10 * sum(events) >= sum(sessions)
