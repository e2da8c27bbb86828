-- Test rows of four holdouts: each user's ratings from one place to another, up to an overall number of rows.
WITH cur AS (
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, received_at DESC, rating DESC) AS rn
  FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
) WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_ts, user_id, item_id) AS p FROM cur
), holdouts(holdout, low, high, most) AS (
  VALUES ('a', 1, 10, 100000), ('b', 11, 20, 100000), ('c', 1, 10, 1000), ('d', 3, 3, 0)
), candidates AS (
  SELECT holdout, most, row_number() OVER (PARTITION BY holdout ORDER BY rated_ts, user_id, item_id) AS position,
         user_id, item_id, rating, rated_ts
  FROM numbered JOIN holdouts ON p BETWEEN low AND high
)
SELECT holdout, position, user_id, item_id, rating, rated_ts FROM candidates WHERE most <= 0 OR position <= most
