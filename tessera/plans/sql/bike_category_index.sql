-- Per-column category indexes of the categorical bike fields.
WITH v AS (
  SELECT 'season' AS "column", CAST(season AS VARCHAR) AS value FROM bike_hours WHERE season IS NOT NULL
  UNION
  SELECT 'yr' AS "column", CAST(yr AS VARCHAR) AS value FROM bike_hours WHERE yr IS NOT NULL
  UNION
  SELECT 'mnth' AS "column", CAST(mnth AS VARCHAR) AS value FROM bike_hours WHERE mnth IS NOT NULL
  UNION
  SELECT 'hr' AS "column", CAST(hr AS VARCHAR) AS value FROM bike_hours WHERE hr IS NOT NULL
  UNION
  SELECT 'holiday' AS "column", CAST(holiday AS VARCHAR) AS value FROM bike_hours WHERE holiday IS NOT NULL
  UNION
  SELECT 'weekday' AS "column", CAST(weekday AS VARCHAR) AS value FROM bike_hours WHERE weekday IS NOT NULL
  UNION
  SELECT 'workingday' AS "column", CAST(workingday AS VARCHAR) AS value FROM bike_hours WHERE workingday IS NOT NULL
  UNION
  SELECT 'weathersit' AS "column", CAST(weathersit AS VARCHAR) AS value FROM bike_hours WHERE weathersit IS NOT NULL
)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS BIGINT) AS idx,
       CAST(count(*) OVER (PARTITION BY "column") AS INTEGER) AS width
FROM v
