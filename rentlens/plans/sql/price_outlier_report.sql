WITH q AS (
  SELECT neighborhood, quantile_cont(post_price, 0.25) AS q1, quantile_cont(post_price, 0.75) AS q3
  FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
), f AS (
  SELECT neighborhood, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q
)
SELECT r.id, r.neighborhood, r.post_price, f.low_fence, f.high_fence
FROM rooms r JOIN f ON r.neighborhood = f.neighborhood
WHERE r.post_price < f.low_fence OR r.post_price > f.high_fence
