-- Five contiguous folds over (rated_ts, user, film) order; each rating is test once and base four times.
WITH cur AS (
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, received_at DESC, rating DESC) AS rn
  FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
) WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY rated_ts, user_id, item_id) AS p, count(*) OVER () AS n FROM cur
), folded AS (SELECT *, CAST(floor((p - 1) * 5 / n) + 1 AS INTEGER) AS f FROM numbered)
SELECT CAST(k.fold AS INTEGER) AS fold, CASE WHEN k.fold = f THEN 'test' ELSE 'base' END AS split,
       user_id, item_id, rating, rated_ts
FROM folded, (SELECT unnest(range(1, 6)) AS fold) k
