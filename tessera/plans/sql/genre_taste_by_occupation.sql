-- Current ratings under every genre of their film, by the rater's occupation.
WITH rated AS (
SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_ts DESC, received_at DESC, rating DESC) AS rn
  FROM film_ratings WHERE rating BETWEEN 1 AND 5
) WHERE rn = 1
), cur AS (
SELECT DISTINCT item_id, genre_flags FROM (
  SELECT *, rank() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rk FROM film_catalog
) WHERE rk = 1
), flags AS (SELECT item_id, unnest(range(len(genre_flags))) AS idx, unnest(genre_flags) AS flag FROM cur)
SELECT lower(trim(v.occupation)) AS occupation, g.name AS genre, count(*) AS ratings,
       count(DISTINCT r.user_id) AS users, avg(r.rating) AS mean_rating
FROM rated r JOIN film_viewers v USING (user_id) JOIN flags f ON f.item_id = r.item_id AND f.flag = '1'
JOIN genre_names g ON g.idx = f.idx AND g.name <> ''
GROUP BY 1, 2
