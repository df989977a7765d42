-- uses: response_elements
SELECT raw_device, device, count(*) AS elements, count(DISTINCT store_id) AS stores
FROM response_elements
WHERE query_pack IN ('url_device_channel', 'url_country_device')
GROUP BY ALL
