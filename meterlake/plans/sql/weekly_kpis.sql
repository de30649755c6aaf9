-- One row per ISO week of the warehouse series: totals, revenue per trip and growth over the previous week present.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), weeks AS (
    SELECT CAST(isoyear(pickup_date) AS BIGINT) AS iso_year, CAST(week(pickup_date) AS BIGINT) AS iso_week,
           MIN(CAST(date_trunc('week', pickup_date) AS DATE)) AS week_start,
           COUNT(*) AS days,
           SUM(total_revenue) AS total_revenue,
           CAST(SUM(total_trips) AS BIGINT) AS total_trips,
           CAST(SUM(total_passengers) AS BIGINT) AS total_passengers
    FROM series WHERE pickup_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, total_revenue / NULLIF(total_trips, 0) AS revenue_per_trip,
       (total_revenue - LAG(total_revenue) OVER w) / NULLIF(LAG(total_revenue) OVER w, 0) AS revenue_growth
FROM weeks
WINDOW w AS (ORDER BY iso_year, iso_week)
