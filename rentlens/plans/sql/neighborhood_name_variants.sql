WITH f AS (
  SELECT neighborhood,
         trim(regexp_replace(lower(neighborhood), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g')) AS folded
  FROM rooms WHERE neighborhood IS NOT NULL
)
SELECT folded, count(DISTINCT neighborhood) AS spellings, count(*) AS posts
FROM f GROUP BY folded HAVING count(DISTINCT neighborhood) >= 2
