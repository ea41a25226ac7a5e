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
  FROM apartments
)
, g AS (
  SELECT neighborhood, count(*) AS n_all,
         round_even(quantile_cont(post_price, 0.5) FILTER (WHERE size IN ('studio', 'one bedroom', 'two bedroom', 'three bedroom', 'four bedroom', 'five bedroom', 'other')), 0) AS post_price,
         count(*) FILTER (WHERE size IN ('studio', 'one bedroom', 'two bedroom', 'three bedroom', 'four bedroom', 'five bedroom', 'other')) AS n_kept
  FROM e WHERE neighborhood IS NOT NULL GROUP BY neighborhood
)
SELECT neighborhood, CAST(post_price AS DOUBLE) AS post_price,
       row_number() OVER (ORDER BY post_price ASC, neighborhood ASC) AS rank
FROM g WHERE n_all >= 30 AND n_kept > 0
