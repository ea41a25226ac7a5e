SELECT neighborhood, count(*) AS posts
FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood HAVING count(*) >= 30
