-- Per-user holdouts: positions 1-10 (set a) and 11-20 (set b) are test.
WITH cur AS (
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, received_at DESC, rating DESC) AS rn
  FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
) WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_ts, user_id, item_id) AS p FROM cur
)
SELECT h.holdout,
       CASE WHEN (h.holdout = 'a' AND p BETWEEN 1 AND 10) OR (h.holdout = 'b' AND p BETWEEN 11 AND 20) THEN 'test' ELSE 'base' END AS split,
       user_id, item_id, rating, rated_ts
FROM numbered, (SELECT unnest(['a', 'b']) AS holdout) h
