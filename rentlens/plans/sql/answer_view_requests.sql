WITH e AS (
  SELECT id, category, region, post_datetime, neighborhood,
         lower(post_title_text) AS post_title_text, post_price, post_link,
         scrape_date, page_id, pos,
         CAST(post_datetime AS DATE) AS post_date,
         CASE
           WHEN lower(post_title_text) IS NULL THEN 'other'
           WHEN contains(lower(post_title_text), 'studio') THEN 'studio'
           WHEN regexp_matches(lower(post_title_text), '5br|5bd|5 br|5 bd|5 bed|five bedroom') THEN 'five bedroom'
           WHEN regexp_matches(lower(post_title_text), '4br|4bd|4 br|4 bd|4 bed|four bedroom') THEN 'four bedroom'
           WHEN regexp_matches(lower(post_title_text), '3br|3bd|3 br|3 bd|3 bed|three bedroom') THEN 'three bedroom'
           WHEN regexp_matches(lower(post_title_text), '2br|2bd|2 br|2 bd|2 bed|two bedroom') THEN 'two bedroom'
           WHEN regexp_matches(lower(post_title_text), '1br|1bd|1 br|1 bd|1 bed|one bedroom') THEN 'one bedroom'
           ELSE 'other'
         END AS size
  FROM rooms
)
, r AS (SELECT DISTINCT * FROM view_requests),
n AS (SELECT DISTINCT request_id, unnest(neighborhoods) AS neighborhood, price_low, price_high, sizes FROM r)
SELECT n.request_id, n.neighborhood, count(e.post_price) AS posts, quantile_cont(e.post_price, 0.5) AS median_price
FROM n LEFT JOIN e
  ON e.neighborhood = n.neighborhood
 AND e.post_price BETWEEN n.price_low AND n.price_high
 AND list_contains(n.sizes, e.size)
GROUP BY n.request_id, n.neighborhood
