-- uses: scanned_texts
WITH tags AS (
    SELECT plan_id, (generate_subscripts(plan_tags, 1) - 1)::INT AS tag_index, store_id, unnest(plan_tags) AS tag
    FROM tracking_plans
)
SELECT plan_id, tag_index, store_id, tag.tag_key AS tag_key,
       CASE WHEN tag.tag_key IN ('page_type', 'product_category', 'product_id', 'price_band', 'stock_status',
                                 'cart_value_band', 'customer_type', 'traffic_intent', 'experiment', 'landing_type',
                                 'lead_type', 'template_version') IS NOT TRUE THEN 'not_allowed'
            WHEN personal.text IS NOT NULL THEN 'pii_value'
            ELSE 'accepted' END AS verdict,
       if(verdict = 'accepted', tag.tag_value, NULL) AS accepted_value
FROM tags
LEFT JOIN (SELECT DISTINCT text FROM scanned_texts WHERE email OR phone) personal ON personal.text = tag.tag_value
