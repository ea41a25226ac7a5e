WITH s AS (
  SELECT neighborhood, count(*) AS posts,
         trim(regexp_replace(lower(neighborhood), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS folded
  FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
)
SELECT neighborhood, folded, posts,
       first_value(neighborhood) OVER (PARTITION BY folded ORDER BY posts DESC, neighborhood ASC) AS canonical
FROM s
