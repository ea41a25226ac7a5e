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
), s AS (
  SELECT neighborhood, count(*) AS posts, trim(regexp_replace(lower(neighborhood), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS folded
  FROM rooms WHERE neighborhood IS NOT NULL GROUP BY neighborhood
), c AS (
  SELECT neighborhood,
         first_value(neighborhood) OVER (PARTITION BY folded ORDER BY posts DESC, neighborhood ASC) AS canonical
  FROM s WHERE folded IN ('kestrel heights', 'alder park', 'alder flats')
)
SELECT c.canonical AS neighborhood, post_date, quantile_cont(post_price, 0.5) AS median_price,
       CAST(post_date - DATE '2020-04-08' AS BIGINT) AS post_date_delta,
       strftime(post_date, '%Y-%m-%d') AS format_date
FROM e JOIN c ON e.neighborhood = c.neighborhood
WHERE post_price BETWEEN 1000 AND 2000 AND size IN ('studio', 'one bedroom', 'two bedroom', 'three bedroom', 'four bedroom', 'five bedroom', 'other') AND post_date IS NOT NULL
GROUP BY c.canonical, post_date
