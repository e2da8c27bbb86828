-- Season values as text, numbered in code-point order.
SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT CAST(season AS VARCHAR) AS value FROM bike_hours WHERE season IS NOT NULL)
