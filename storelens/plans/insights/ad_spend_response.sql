-- uses: covered_days
SELECT store_id, count(*) AS days, sum(y) / nullif(sum(x), 0) AS roas,
       if(min(x) < max(x), round(regr_slope(y, x), 9), NULL) AS slope,
       if(min(x) < max(x), round(regr_intercept(y, x), 9), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), round(corr(y, x), 9), NULL) AS correlation
FROM (
    SELECT store_id, ad_spend::DOUBLE AS x, ad_conversion_value::DOUBLE AS y
    FROM covered_days
    WHERE list_contains(feeds, 'google_ads')
)
GROUP BY ALL
HAVING count(*) >= 14
