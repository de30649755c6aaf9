-- The KPI scorecard for each calendar month of the warehouse series.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), months AS (
    SELECT strftime(pickup_date, '%Y-%m') AS month, COUNT(*) AS days,
           COALESCE(SUM(total_revenue), 0.0) AS total_revenue,
           CAST(COALESCE(SUM(total_trips), 0) AS BIGINT) AS total_trips,
           CAST(COALESCE(SUM(total_passengers), 0) AS BIGINT) AS total_passengers
    FROM series WHERE pickup_date IS NOT NULL GROUP BY 1
)
SELECT *, total_revenue / NULLIF(total_trips, 0) AS revenue_per_trip,
       total_revenue / NULLIF(total_passengers, 0) AS revenue_per_passenger
FROM months
