-- uses: kept_elements
SELECT store_id, snapshot_id, canonical_url, device, channel, measure, count(*) AS value_count,
       arg_max(number, place) AS kept_value, sum(number) AS summed_value, count(DISTINCT raw_url) AS raw_urls
FROM kept_elements
WHERE clean AND query_pack = 'url_device_channel' AND number IS NOT NULL
  AND measure NOT IN ('average_scroll_depth', 'active_time_seconds')
GROUP BY ALL
HAVING count(*) >= 2
