WITH t AS (
  SELECT 'rooms' AS table_name, * FROM rooms
  UNION ALL
  SELECT 'apartments' AS table_name, * FROM apartments
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, post_link ORDER BY scrape_date, id) AS rn FROM t
)
SELECT table_name, id, 'repeated_link' AS rule, post_link FROM ranked WHERE rn > 1
UNION ALL
SELECT table_name, id, 'id_mismatch', post_link FROM t
WHERE id IS DISTINCT FROM (post_link || '_' || strftime(scrape_date, '%Y_%m_%d'))
UNION ALL
SELECT table_name, id, 'missing_value', post_link FROM t
WHERE neighborhood IS NULL OR post_title_text IS NULL OR post_datetime IS NULL
UNION ALL
SELECT table_name, id, 'below_floor', post_link FROM t WHERE post_price < 800
