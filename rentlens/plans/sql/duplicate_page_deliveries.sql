SELECT page_id, count(*) AS deliveries,
       count(DISTINCT (category, region, scrape_date, html)) = 1 AS identical
FROM result_pages GROUP BY page_id HAVING count(*) > 1
