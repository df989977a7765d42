-- Every tag value, landing page and search query, and what it looks like.
SELECT *, regexp_matches(text, '[^\s\pZ@]+@[^\s\pZ@]+\.[^\s\pZ@]+') AS email,
       regexp_matches(text, '\+?\p{Nd}[\p{Nd}\s\pZ().-]{7,}\p{Nd}') AS phone
FROM (
    SELECT store_id, 'tag_value' AS field_name, unnest(plan_tags).tag_value AS text FROM tracking_plans
    UNION ALL SELECT store_id, 'landing_page', dimension_values[2] FROM traffic_rows WHERE record_type = 'funnel_event'
    UNION ALL SELECT store_id, 'search_query', row_keys[3] FROM search_rows WHERE record_type = 'detail'
)
WHERE text IS NOT NULL
