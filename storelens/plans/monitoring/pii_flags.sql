-- uses: scanned_texts
SELECT store_id, field_name, count(*) AS value_count, count(*) FILTER (email) AS email_like,
       count(*) FILTER (phone) AS phone_like, count(*) FILTER (email OR phone) AS flagged
FROM scanned_texts
GROUP BY ALL
