-- uses: dated_ads
SELECT * EXCLUDE (listed, good, in_range, is_current)
FROM dated_ads
WHERE good AND in_range
