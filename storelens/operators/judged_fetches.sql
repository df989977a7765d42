-- Each listed fetch and whether it is good.
-- uses: store_clocks, page_soundness
SELECT f.*, c.zone,
       f.error_text IS NULL AND (f.feed <> 'shopify' OR (c.zone IS NOT NULL AND p.sound IS TRUE)) AS good
FROM feed_runs f
LEFT JOIN store_clocks c USING (store_id)
LEFT JOIN (SELECT store_id, run_id, bool_and(sound) AS sound FROM page_soundness GROUP BY ALL) p
       USING (store_id, run_id)
