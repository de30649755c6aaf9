-- ISO 8601 week-numbering year and week of each distinct warehouse date.
SELECT pickup_date, CAST(isoyear(pickup_date) AS BIGINT) AS iso_year, CAST(week(pickup_date) AS BIGINT) AS iso_week
FROM (SELECT DISTINCT pickup_date FROM daily_metrics_final)
