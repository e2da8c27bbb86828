-- Size of the current rating matrix.
WITH cur AS (
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, received_at DESC, rating DESC) AS rn
  FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
) WHERE rn = 1
)
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id))::DOUBLE AS density, avg(rating) AS mean_rating
FROM cur
