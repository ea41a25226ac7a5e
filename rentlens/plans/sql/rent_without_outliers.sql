WITH q AS (
  SELECT neighborhood, quantile_cont(post_price, 0.25) AS q1, quantile_cont(post_price, 0.75) AS q3
  FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
), t AS (
  SELECT r.neighborhood, r.post_price,
         r.post_price BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) AS inside
  FROM rooms r JOIN q ON r.neighborhood = q.neighborhood
)
SELECT neighborhood, count(*) AS posts, count(*) FILTER (WHERE inside) AS kept_posts,
       CAST(round_even(quantile_cont(post_price, 0.5), 0) AS DOUBLE) AS median_price,
       CAST(round_even(avg(post_price), 0) AS DOUBLE) AS mean_price,
       CAST(round_even(quantile_cont(post_price, 0.5) FILTER (WHERE inside), 0) AS DOUBLE) AS kept_median_price,
       CAST(round_even(avg(post_price) FILTER (WHERE inside), 0) AS DOUBLE) AS kept_mean_price
FROM t GROUP BY neighborhood
