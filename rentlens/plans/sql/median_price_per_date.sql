SELECT CAST(post_datetime AS DATE) AS post_date, neighborhood, quantile_cont(post_price, 0.5) AS median_price
FROM rooms WHERE post_datetime IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2
