-- Weekday of each distinct warehouse date, Sunday = 1 to Saturday = 7.
SELECT pickup_date, CAST(dayofweek(pickup_date) + 1 AS BIGINT) AS day_of_week
FROM (SELECT DISTINCT pickup_date FROM daily_metrics_final)
