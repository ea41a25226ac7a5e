WITH t AS (SELECT category, region, post_price FROM rooms UNION ALL SELECT category, region, post_price FROM apartments)
SELECT category, region, count(*) AS posts,
       CAST(round_even(quantile_cont(post_price, 0.5), 0) AS DOUBLE) AS median_price,
       CAST(round_even(avg(post_price), 0) AS DOUBLE) AS mean_price
FROM t GROUP BY category, region
