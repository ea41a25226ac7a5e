WITH w AS (
  SELECT neighborhood, CAST(date_trunc('week', CAST(post_datetime AS DATE)) AS DATE) AS week_start, count(*) AS posts,
         quantile_cont(post_price, 0.5) AS median_price
  FROM rooms WHERE neighborhood IS NOT NULL AND post_datetime IS NOT NULL
  GROUP BY 1, 2
)
SELECT neighborhood, week_start, posts, median_price,
       median_price - lag(median_price) OVER (PARTITION BY neighborhood ORDER BY week_start) AS change
FROM w
