-- The elements of those blocks with their nine dimensions and device class.
-- uses: response_blocks
SELECT response_id, store_id, query_pack, block_index, row_index::INT AS row_index, metric_name, element,
       if(json_exists(element, '$.Url'), element ->> '$.Url', element ->> '$.URL') AS raw_url,
       element ->> '$.Device' AS raw_device,
       CASE lower(regexp_replace(raw_device, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
            WHEN 'pc' THEN 'desktop' WHEN 'desktop' THEN 'desktop'
            WHEN 'mobile' THEN 'mobile' WHEN 'chromemobile' THEN 'mobile' WHEN 'mobile safari' THEN 'mobile'
            WHEN 'tablet' THEN 'tablet' ELSE 'other' END AS device,
       element ->> '$.Channel' AS channel, element ->> '$.Source' AS traffic_source,
       element ->> '$.Medium' AS medium, element ->> '$.Campaign' AS campaign,
       CASE WHEN json_exists(element, '$."Country/Region"') THEN element ->> '$."Country/Region"'
            WHEN json_exists(element, '$.CountryRegion') THEN element ->> '$.CountryRegion'
            ELSE element ->> '$.Country' END AS country_region,
       element ->> '$.OS' AS os, element ->> '$.Browser' AS browser
FROM (
    SELECT * EXCLUDE (information), unnest(information) AS element,
           generate_subscripts(information, 1) - 1 AS row_index
    FROM response_blocks
)
WHERE json_type(element) = 'OBJECT'
