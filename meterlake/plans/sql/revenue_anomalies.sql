-- Days whose absolute revenue z-score is above 2.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), scored AS (
    SELECT pickup_date, total_revenue,
           (total_revenue - AVG(total_revenue) OVER ()) / NULLIF(STDDEV_SAMP(total_revenue) OVER (), 0) AS revenue_z_score
    FROM series
)
SELECT * FROM scored WHERE abs(revenue_z_score) > 2.0
