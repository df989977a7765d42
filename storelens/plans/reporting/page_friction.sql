-- uses: named_facts
SELECT *, dead_clicks / nullif(sessions, 0) AS dead_click_rate, rage_clicks / nullif(sessions, 0) AS rage_click_rate,
       error_clicks / nullif(sessions, 0) AS error_click_rate,
       script_errors / nullif(sessions, 0) AS script_error_rate
FROM (
    SELECT store_id, canonical_url, device, channel, sum(COLUMNS('^(sessions|.*_clicks|script_errors|quickbacks)$'))
    FROM named_facts
    WHERE query_pack = 'url_device_channel' AND canonical_url <> ''
    GROUP BY ALL
)
