-- Distinct valid rating events.
SELECT DISTINCT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_ts, received_at
FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
