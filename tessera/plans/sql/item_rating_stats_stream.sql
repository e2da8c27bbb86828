-- Per-film counts over distinct events, late ones included.
WITH ev AS (
  SELECT DISTINCT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_ts FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT item_id, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating, max(rated_ts) AS last_rated_ts
FROM ev GROUP BY item_id
