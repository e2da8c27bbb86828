-- Rating rows whose user or film is unknown, counted per pair.
SELECT 'unknown_user' AS reason, user_id, item_id, count(*) AS n
FROM film_ratings r WHERE NOT EXISTS (SELECT 1 FROM film_viewers v WHERE v.user_id = r.user_id)
GROUP BY user_id, item_id
UNION ALL
SELECT 'unknown_item' AS reason, user_id, item_id, count(*) AS n
FROM film_ratings r WHERE NOT EXISTS (SELECT 1 FROM film_catalog c WHERE c.item_id = r.item_id)
GROUP BY user_id, item_id
