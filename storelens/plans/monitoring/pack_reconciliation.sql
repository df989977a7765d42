-- uses: named_facts, known_packs
WITH sums AS (
    SELECT store_id, snapshot_id, list(DISTINCT query_pack) AS packs,
           [sum(sessions) FILTER (pack_no = 1), sum(sessions) FILTER (pack_no = 2),
            sum(sessions) FILTER (pack_no = 3), sum(sessions) FILTER (pack_no = 4)] AS visits
    FROM named_facts JOIN known_packs USING (query_pack)
    GROUP BY ALL
)
SELECT store_id, snapshot_id, visits[1] AS overall_sessions, visits[2] AS page_sessions,
       visits[3] AS campaign_sessions, visits[4] AS country_sessions,
       list_filter(['overall', 'url_device_channel', 'source_medium_campaign', 'url_country_device'],
                   lambda pack: NOT list_contains(packs, pack)) AS missing_packs,
       visits[2] / nullif(visits[1], 0) AS page_share, list_max(visits) - list_min(visits) AS spread
FROM sums
