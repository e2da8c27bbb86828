-- Genre dictionary without blank entries.
SELECT idx, name FROM genre_names WHERE name <> '' AND idx IS NOT NULL
