WITH f AS (
  SELECT category, post_link, post_price, post_datetime,
         trim(regexp_replace(lower(neighborhood), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS neighborhood,
         trim(regexp_replace(lower(post_title_text), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS title
  FROM (SELECT * FROM rooms UNION ALL SELECT * FROM apartments)
)
SELECT category, neighborhood, title, count(DISTINCT post_link) AS links,
       min(post_price) AS lowest_price, max(post_price) AS highest_price,
       min(post_datetime) AS first_posted, max(post_datetime) AS last_posted
FROM f WHERE neighborhood <> '' AND title <> ''
GROUP BY category, neighborhood, title HAVING count(DISTINCT post_link) >= 2
