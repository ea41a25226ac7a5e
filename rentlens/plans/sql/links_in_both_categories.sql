WITH r AS (SELECT post_link, count(*) AS rooms_rows, min(scrape_date) AS first_rooms_date FROM rooms GROUP BY post_link),
     a AS (SELECT post_link, count(*) AS apartments_rows, min(scrape_date) AS first_apartments_date FROM apartments GROUP BY post_link)
SELECT r.post_link, rooms_rows, apartments_rows, first_rooms_date, first_apartments_date
FROM r JOIN a ON r.post_link = a.post_link
