-- Mean revenue and trips per weekday over dated rows of the series.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
)
SELECT CAST(dayofweek(pickup_date) + 1 AS BIGINT) AS day_of_week,
       AVG(total_revenue) AS avg_revenue, AVG(total_trips) AS avg_trips, COUNT(*) AS days
FROM series WHERE pickup_date IS NOT NULL GROUP BY 1
