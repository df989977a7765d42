-- uses: dated_search
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY seo_clicks DESC, seo_impressions DESC, query_text))::INT
           AS query_rank,
       * EXCLUDE (store_id)
FROM (
    SELECT store_id, query_text, sum(clicks) AS seo_clicks, sum(shown) AS seo_impressions,
           sum(clicks) / nullif(sum(shown), 0) AS seo_ctr,
           sum(shown * avg_position) FILTER (shown > 0) / sum(shown) FILTER (shown > 0 AND avg_position IS NOT NULL)
               AS avg_position
    FROM dated_search
    WHERE record_type = 'detail' AND is_current AND query_text <> ''
    GROUP BY ALL
)
QUALIFY query_rank <= 20
