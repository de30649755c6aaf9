-- The ISO week's total revenue on each of its days; the NULL date is its own week.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
)
SELECT pickup_date, total_revenue,
       SUM(total_revenue) OVER (PARTITION BY isoyear(pickup_date), week(pickup_date)) AS weekly_revenue
FROM series
