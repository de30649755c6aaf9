-- The warehouse table after every delivery was processed, with the last month that touched each date.
WITH files AS (
    SELECT file_name AS source_file, MAX(strftime(delivered_at, '%Y-%m')) AS run
    FROM file_deliveries WHERE file_format = 'parquet' GROUP BY file_name
), fresh AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(VendorID) AS total_trips, CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
           AVG(CASE WHEN CAST(trip_distance AS VARCHAR) <> 'nan' THEN trip_distance END) AS avg_trip_distance,
           AVG(CASE WHEN CAST(fare_amount AS VARCHAR) <> 'nan' THEN fare_amount END) AS avg_fare_amount,
           COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN total_amount END), 0.0) AS total_revenue,
           MAX(run) AS last_run
    FROM taxi_trips JOIN files USING (source_file)
    WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT f.* FROM daily_metrics_final d JOIN fresh f ON d.pickup_date = f.pickup_date
UNION ALL
SELECT d.pickup_date, d.total_trips, d.total_passengers, d.avg_trip_distance, d.avg_fare_amount, d.total_revenue, NULL
FROM daily_metrics_final d WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.pickup_date = d.pickup_date)
UNION ALL
SELECT f.* FROM fresh f WHERE NOT EXISTS (SELECT 1 FROM daily_metrics_final d WHERE f.pickup_date = d.pickup_date)
