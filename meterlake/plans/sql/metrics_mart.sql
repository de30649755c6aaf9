-- The 16-column daily metrics mart over the warehouse series.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), daily AS (
    SELECT *,
           total_revenue / NULLIF(total_trips, 0) AS revenue_per_trip,
           total_passengers / NULLIF(total_trips, 0) AS passengers_per_trip,
           total_revenue / NULLIF(total_passengers, 0) AS revenue_per_passenger,
           total_revenue - LAG(total_revenue) OVER (ORDER BY pickup_date NULLS FIRST) AS revenue_diff_day,
           (total_revenue - LAG(total_revenue) OVER (ORDER BY pickup_date NULLS FIRST))
             / NULLIF(LAG(total_revenue) OVER (ORDER BY pickup_date NULLS FIRST), 0) AS revenue_pct_change,
           AVG(total_revenue) OVER (ORDER BY pickup_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d_revenue,
           CAST(dayofweek(pickup_date) + 1 AS BIGINT) AS day_of_week,
           (total_revenue - AVG(total_revenue) OVER ()) / NULLIF(STDDEV_SAMP(total_revenue) OVER (), 0) AS revenue_z_score,
           SUM(total_revenue) OVER (PARTITION BY isoyear(pickup_date), week(pickup_date)) AS weekly_revenue
    FROM series
)
SELECT pickup_date, total_trips, total_passengers, total_revenue, avg_trip_distance, avg_fare_amount,
       revenue_per_trip, passengers_per_trip, revenue_per_passenger, revenue_diff_day, revenue_pct_change,
       rolling_avg_7d_revenue, day_of_week, revenue_z_score, weekly_revenue,
       (weekly_revenue - LAG(weekly_revenue) OVER w) / NULLIF(LAG(weekly_revenue) OVER w, 0) AS weekly_revenue_growth
FROM daily
WINDOW w AS (ORDER BY isoyear(pickup_date) NULLS FIRST, week(pickup_date) NULLS FIRST, pickup_date NULLS FIRST)
