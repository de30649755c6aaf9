-- Unit ratios of each day of the warehouse series; NULL on a zero or NULL divisor.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
)
SELECT pickup_date,
       total_revenue / NULLIF(total_trips, 0) AS revenue_per_trip,
       total_passengers / NULLIF(total_trips, 0) AS passengers_per_trip,
       total_revenue / NULLIF(total_passengers, 0) AS revenue_per_passenger
FROM series
