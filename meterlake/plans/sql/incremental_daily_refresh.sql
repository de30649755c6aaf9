-- The warehouse table after upserting the days of months delivered after 2021-06-01.
WITH s AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           COUNT(VendorID) AS total_trips,
           CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
           AVG(CASE WHEN CAST(trip_distance AS VARCHAR) = 'nan' THEN NULL ELSE trip_distance END) AS avg_trip_distance,
           AVG(CASE WHEN CAST(fare_amount AS VARCHAR) = 'nan' THEN NULL ELSE fare_amount END) AS avg_fare_amount,
           COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END), 0.0) AS total_revenue
    FROM taxi_trips
    WHERE tpep_pickup_datetime IS NOT NULL AND source_month IN (SELECT source_month FROM file_deliveries WHERE file_format = 'parquet' AND delivered_at > TIMESTAMP '2021-06-01 00:00:00')
    GROUP BY 1), t AS (SELECT pickup_date, total_trips, total_passengers, avg_trip_distance, avg_fare_amount, total_revenue FROM daily_metrics_final)
SELECT t.* FROM t WHERE t.pickup_date IS NULL OR t.pickup_date NOT IN (SELECT pickup_date FROM s)
UNION ALL
SELECT s.* FROM s JOIN t ON s.pickup_date = t.pickup_date
UNION ALL
SELECT s.* FROM s WHERE s.pickup_date NOT IN (SELECT pickup_date FROM t WHERE pickup_date IS NOT NULL)
