WITH t AS (
  SELECT category, region, scrape_date, post_link FROM rooms
  UNION ALL
  SELECT category, region, scrape_date, post_link FROM apartments
), f AS (SELECT category, post_link, min(scrape_date) AS first_date FROM t GROUP BY category, post_link)
SELECT t.category, t.region, t.scrape_date, count(*) AS rows,
       sum(CASE WHEN t.scrape_date = f.first_date THEN 1 ELSE 0 END) AS first_links
FROM t JOIN f ON t.category = f.category AND t.post_link = f.post_link
GROUP BY t.category, t.region, t.scrape_date
