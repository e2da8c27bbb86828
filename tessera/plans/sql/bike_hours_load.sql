-- Distinct consistent hourly records.
SELECT DISTINCT * FROM bike_hours
WHERE cnt = casual + registered AND season BETWEEN 1 AND 4 AND mnth BETWEEN 1 AND 12 AND hr BETWEEN 0 AND 23
  AND weekday BETWEEN 0 AND 6 AND (weathersit IS NULL OR weathersit BETWEEN 1 AND 4)
