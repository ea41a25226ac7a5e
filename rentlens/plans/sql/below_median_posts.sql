WITH m AS (
  SELECT neighborhood, quantile_cont(post_price, 0.5) AS median_price
  FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
)
SELECT r.id, r.neighborhood, r.post_price, m.median_price,
       CASE WHEN m.median_price <> 0 THEN r.post_price / m.median_price END AS share
FROM rooms r JOIN m ON r.neighborhood = m.neighborhood
WHERE r.post_price < m.median_price
