WITH s AS (
  SELECT neighborhood, count(*) AS posts,
         trim(regexp_replace(lower(neighborhood), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS folded
  FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
), c AS (
  SELECT neighborhood,
         first_value(neighborhood) OVER (PARTITION BY folded ORDER BY posts DESC, neighborhood ASC) AS canonical
  FROM s
)
SELECT c.canonical AS neighborhood, count(DISTINCT r.neighborhood) AS spellings, count(*) AS posts,
       CAST(round_even(quantile_cont(r.post_price, 0.5), 0) AS DOUBLE) AS median_price,
       CAST(round_even(avg(r.post_price), 0) AS DOUBLE) AS mean_price
FROM rooms r JOIN c ON r.neighborhood = c.neighborhood
GROUP BY c.canonical
