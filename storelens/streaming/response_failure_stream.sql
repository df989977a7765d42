-- uses: judged_responses
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start,
       count(*) AS responses, count(DISTINCT store_id) AS stores,
       count(*) FILTER (http_status >= 500) AS server_errors,
       count(*) FILTER (http_status < 500 AND http_status <> 200) AS other_errors,
       count(*) FILTER (http_status = 200 AND verdict <> 'usable') AS bad_bodies,
       count(*) FILTER (verdict <> 'usable') / count(*) AS failure_rate
FROM judged_responses
GROUP BY ALL
