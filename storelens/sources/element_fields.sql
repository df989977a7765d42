-- One row per key of each element: the dimension it stands for, or the number it holds.
-- uses: response_elements
SELECT response_id, block_index, row_index, key,
       CASE WHEN key IN ('Url', 'URL') THEN 'URL'
            WHEN key IN ('Country/Region', 'CountryRegion', 'Country') THEN 'Country/Region'
            WHEN key IN ('Device', 'Channel', 'Source', 'Medium', 'Campaign', 'OS', 'Browser') THEN key
       END AS dimension,
       key IN ('totalSessionCount', 'totalBotSessionCount', 'distinctUserCount', 'pagesPerSessionPercentage',
               'sessionsCount', 'sessionsWithMetricPercentage', 'sessionsWithoutMetricPercentage', 'pagesViews',
               'subTotal', 'averageScrollDepth', 'totalTime', 'activeTime') AS is_numeric,
       CASE WHEN is_numeric AND regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN text::DOUBLE END AS number
FROM (
    SELECT response_id, block_index, row_index,
           unnest(json_keys(element)) AS key, unnest(json_extract_string(element, '$.*')) AS text
    FROM response_elements
)
