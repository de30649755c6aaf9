-- Rows whose pickup month differs from their source month, per (source month, pickup month).
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       COUNT(*) AS row_count, MIN(tpep_pickup_datetime) AS first_pickup, MAX(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY 1, 2
