WITH t AS (
  SELECT category, scrape_date, post_datetime FROM rooms
  UNION ALL
  SELECT category, scrape_date, post_datetime FROM apartments
)
SELECT category, CAST(scrape_date - CAST(post_datetime AS DATE) AS BIGINT) AS lag_days, count(*) AS rows
FROM t GROUP BY 1, 2
