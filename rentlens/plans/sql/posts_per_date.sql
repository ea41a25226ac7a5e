SELECT CAST(post_datetime AS DATE) AS post_date, neighborhood, count(*) AS posts
FROM rooms WHERE post_datetime IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2
