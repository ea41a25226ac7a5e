SELECT neighborhood,
       CAST(round_even(quantile_cont(post_price, 0.5), 0) AS DOUBLE) AS median_price,
       CAST(round_even(avg(post_price), 0) AS DOUBLE) AS mean_price
FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
