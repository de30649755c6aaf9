-- Days more than 3 trailing sample deviations from the mean of their previous 28 days (at least 7 revenues).
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), scored AS (
    SELECT pickup_date, total_revenue,
           COUNT(total_revenue) OVER w AS baseline_days,
           AVG(total_revenue) OVER w AS trailing_mean,
           STDDEV_SAMP(total_revenue) OVER w AS trailing_sd
    FROM series WHERE pickup_date IS NOT NULL
    WINDOW w AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), z AS (
    SELECT *, (total_revenue - trailing_mean) / NULLIF(trailing_sd, 0) AS rolling_z_score FROM scored
)
SELECT pickup_date, total_revenue, trailing_mean, trailing_sd, rolling_z_score
FROM z WHERE baseline_days >= 7 AND abs(rolling_z_score) > 3.0
