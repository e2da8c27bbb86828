-- Newest revision per film.
SELECT DISTINCT item_id, title, release_date, video_release_date, url, genre_flags, updated_at FROM (
  SELECT *, rank() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rk FROM film_catalog
) WHERE rk = 1
