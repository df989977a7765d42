-- Every date text of the three report tables, and the date it means.
SELECT date_text,
       CASE WHEN regexp_full_match(date_text, '\d{8}|\d{4}-\d\d-\d\d')
            THEN try_strptime(replace(date_text, '-', ''), '%Y%m%d')::DATE END AS metric_date
FROM (
    SELECT dimension_values[1] AS date_text FROM traffic_rows
    UNION SELECT row_keys[1] FROM search_rows
    UNION SELECT segments.date FROM ad_rows
)
