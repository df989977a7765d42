-- The four business feeds.
SELECT * FROM (VALUES
    ('shopify', 'orders'),
    ('ga4', 'channel_and_funnel'),
    ('google_ads', 'ad_group_performance'),
    ('gsc', 'search_analytics')
) AS feeds(feed, dataset)
