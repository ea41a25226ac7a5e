SELECT neighborhood, CAST(floor(post_price / 50) * 50 AS BIGINT) AS bin_start,
       CAST(floor(post_price / 50) * 50 + 50 AS BIGINT) AS bin_end, count(*) AS posts
FROM rooms WHERE neighborhood IS NOT NULL GROUP BY 1, 2, 3
