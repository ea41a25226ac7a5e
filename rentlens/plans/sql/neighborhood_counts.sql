SELECT neighborhood, count(*) AS posts,
       row_number() OVER (ORDER BY count(*) DESC, neighborhood ASC) AS rank
FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
