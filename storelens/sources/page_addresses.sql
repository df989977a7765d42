-- Every page address of the behavior, search and order feeds, and its canonical form.
-- uses: response_elements, page_orders
WITH received AS (
    SELECT raw_url AS address FROM response_elements
    UNION SELECT row_keys[2] FROM search_rows
    UNION SELECT landing_site FROM page_orders
), parts AS (
    SELECT address,
           regexp_extract(regexp_replace(address, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                          '^((?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]+)?)([^?#]*)', ['origin', 'path']) AS url
    FROM received
)
SELECT address,
       if(address <> '',
          lower(url.origin) || coalesce(nullif(rtrim(regexp_replace(url.path, ';[^/]*$', ''), '/'), ''), '/'),
          '') AS canonical_url
FROM parts
