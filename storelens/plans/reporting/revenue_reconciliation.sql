-- uses: covered_days
SELECT *, ecommerce_purchases / nullif(orders, 0) AS purchase_capture,
       ga4_revenue / nullif(revenue, 0) AS revenue_capture, ad_conversion_value / nullif(revenue, 0) AS ad_claim_share
FROM (
    SELECT store_id, date_trunc('week', metric_date)::DATE AS week_start, count(*)::INT AS shared_days,
           sum(orders)::DOUBLE AS orders, sum(revenue)::DOUBLE AS revenue,
           sum(ecommerce_purchases)::DOUBLE AS ecommerce_purchases, sum(ga4_revenue)::DOUBLE AS ga4_revenue,
           if(bool_and(list_contains(feeds, 'google_ads')), sum(ad_conversion_value)::DOUBLE, NULL)
               AS ad_conversion_value
    FROM covered_days
    WHERE list_has_all(feeds, ['shopify', 'ga4'])
    GROUP BY ALL
)
