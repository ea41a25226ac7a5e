WITH g AS (
  SELECT neighborhood, round_even(avg(post_price), 0) AS post_price
  FROM rooms
  WHERE neighborhood IN ('Kestrel Heights', 'Alder Park', 'Alder Flats')
  GROUP BY neighborhood
)
SELECT neighborhood, CAST(post_price AS DOUBLE) AS post_price,
       row_number() OVER (ORDER BY post_price ASC, neighborhood ASC) AS rank
FROM g
