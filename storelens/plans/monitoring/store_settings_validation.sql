-- uses: store_clocks
SELECT store_id, len(problems) = 0 AS is_valid, problems, coalesce(retention_days, 400) AS retention_days,
       coalesce(anchor_hour, 0) AS anchor_hour, coalesce(anchor_minute, 0) AS anchor_minute
FROM (
    SELECT *, list_concat(if(report_timezone <> '', [], ['missing_timezone']),
                          if(currency <> '', [], ['missing_currency']),
                          if(report_timezone <> '' AND zone IS NULL, ['invalid_timezone'], []),
                          if(retention_days < 1, ['invalid_retention'], []),
                          if(anchor IS NULL, ['invalid_anchor'], [])) AS problems
    FROM stores JOIN store_clocks USING (store_id)
)
