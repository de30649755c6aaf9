-- Weekly total against the previous row's weekly total, rows in ISO year, week, date order.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), weekly AS (
    SELECT pickup_date,
           SUM(total_revenue) OVER (PARTITION BY isoyear(pickup_date), week(pickup_date)) AS weekly_revenue
    FROM series
)
SELECT pickup_date, weekly_revenue,
       (weekly_revenue - LAG(weekly_revenue) OVER w) / NULLIF(LAG(weekly_revenue) OVER w, 0) AS weekly_revenue_growth
FROM weekly
WINDOW w AS (ORDER BY isoyear(pickup_date) NULLS FIRST, week(pickup_date) NULLS FIRST, pickup_date NULLS FIRST)
