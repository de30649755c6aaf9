-- Revenue in sample standard deviations from the mean of the whole series.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
)
SELECT pickup_date, total_revenue,
       (total_revenue - AVG(total_revenue) OVER ()) / NULLIF(STDDEV_SAMP(total_revenue) OVER (), 0) AS revenue_z_score
FROM series
