-- Warehouse rows surviving the delete of dates absent from 2021-03's pickup dates.
WITH s AS (
    SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date
    FROM taxi_trips WHERE source_month = '2021-03' AND tpep_pickup_datetime IS NOT NULL
)
SELECT pickup_date, total_trips, total_passengers, avg_trip_distance, avg_fare_amount, total_revenue FROM daily_metrics_final
WHERE pickup_date IN (SELECT pickup_date FROM s) OR pickup_date IS NULL
