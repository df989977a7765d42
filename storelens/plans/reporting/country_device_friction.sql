-- uses: named_facts
SELECT store_id, ['country_device', 'country', 'device', 'store'][1 + grouping(country_region, device)] AS grain,
       country_region, device, count(DISTINCT nullif(canonical_url, '')) AS pages, sum(sessions) AS sessions,
       sum(error_clicks) AS error_clicks, sum(script_errors) AS script_errors,
       sum(error_clicks + script_errors) / nullif(sum(sessions), 0) AS error_rate
FROM named_facts
WHERE query_pack = 'url_country_device'
GROUP BY store_id, CUBE (country_region, device)
