-- Each store's time zone and anchor (minutes after midnight, UTC), null where invalid.
SELECT store_id,
       CASE WHEN report_timezone IN (SELECT name FROM pg_timezone_names())
             AND (report_timezone LIKE '%/%' OR report_timezone = 'UTC') THEN report_timezone END AS zone,
       CASE WHEN coalesce(anchor_hour, 0) BETWEEN 0 AND 23 AND coalesce(anchor_minute, 0) BETWEEN 0 AND 59
            THEN 60 * coalesce(anchor_hour, 0) + coalesce(anchor_minute, 0) END AS anchor
FROM stores
