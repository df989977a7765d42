-- uses: response_elements, page_addresses
SELECT store_id, raw_url, canonical_url, count(*) AS elements
FROM response_elements JOIN page_addresses ON address IS NOT DISTINCT FROM raw_url
GROUP BY ALL
