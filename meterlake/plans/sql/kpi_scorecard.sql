-- Totals from 2021-01-01 to 2021-06-30 and ratios of those totals.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), picked AS (
    SELECT * FROM series WHERE pickup_date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
), totals AS (
    SELECT COALESCE(SUM(total_revenue), 0.0) AS total_revenue,
           CAST(COALESCE(SUM(total_trips), 0) AS BIGINT) AS total_trips,
           CAST(COALESCE(SUM(total_passengers), 0) AS BIGINT) AS total_passengers
    FROM picked
)
SELECT total_revenue, total_trips, total_passengers,
       total_revenue / NULLIF(total_trips, 0) AS revenue_per_trip,
       total_revenue / NULLIF(total_passengers, 0) AS revenue_per_passenger
FROM totals
