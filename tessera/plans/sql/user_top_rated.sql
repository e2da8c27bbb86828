-- Each user's ten highest current ratings, ties by film id, with titles.
WITH cur AS (
SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, received_at DESC, rating DESC) AS rn
  FROM film_ratings WHERE rating IS NOT NULL AND rating BETWEEN 1 AND 5
) WHERE rn = 1
), titles AS (
  SELECT item_id, title FROM (SELECT DISTINCT item_id, title, release_date, video_release_date, url, genre_flags, updated_at FROM (
  SELECT *, rank() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rk FROM film_catalog
) WHERE rk = 1) WHERE title IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rank FROM cur
)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, r.rating, t.title
FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id WHERE r.rank <= 10
