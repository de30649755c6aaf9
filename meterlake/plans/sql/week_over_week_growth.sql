-- Each ISO week's total against the previous week present, repeated on every day of the week;
-- weeks exist for dated rows only, so the NULL-date row gets NULL in both columns.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), weeks AS (
    SELECT isoyear(pickup_date) AS y, week(pickup_date) AS w, SUM(total_revenue) AS t
    FROM series WHERE pickup_date IS NOT NULL GROUP BY 1, 2
), growth AS (
    SELECT y, w, (t - LAG(t) OVER (ORDER BY y, w)) / NULLIF(LAG(t) OVER (ORDER BY y, w), 0) AS g
    FROM weeks
)
SELECT s.pickup_date,
       CASE WHEN s.pickup_date IS NOT NULL
            THEN SUM(s.total_revenue) OVER (PARTITION BY isoyear(s.pickup_date), week(s.pickup_date)) END AS weekly_revenue,
       growth.g AS week_over_week_growth
FROM series s LEFT JOIN growth ON isoyear(s.pickup_date) = growth.y AND week(s.pickup_date) = growth.w
