-- Names of the positions flagged exactly '1', in position order.
WITH cur AS (
SELECT DISTINCT item_id, title, release_date, video_release_date, url, genre_flags, updated_at FROM (
  SELECT *, rank() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rk FROM film_catalog
) WHERE rk = 1
), g AS (SELECT idx, name FROM genre_names WHERE name <> '' AND idx IS NOT NULL),
e AS (SELECT item_id, unnest(range(len(genre_flags))) AS p, unnest(genre_flags) AS f FROM cur)
SELECT c.item_id, c.title,
       coalesce(list(g.name ORDER BY e.p) FILTER (WHERE g.name IS NOT NULL), []::VARCHAR[]) AS genres
FROM cur c LEFT JOIN e ON e.item_id = c.item_id AND e.f = '1' LEFT JOIN g ON g.idx = e.p
GROUP BY c.item_id, c.title
