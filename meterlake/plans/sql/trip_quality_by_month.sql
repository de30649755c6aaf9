-- Per source month: rows and counts of each kind of dirt in the raw trips.
SELECT source_month, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS missing_pickup,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS missing_dropoff,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
       COUNT(*) FILTER (WHERE trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) = 'nan' OR trip_distance <= 0) AS bad_distance,
       COUNT(*) FILTER (WHERE fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) = 'nan' OR fare_amount <= 0) AS bad_fare,
       COUNT(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> source_month) AS stray_pickup,
       COUNT(*) FILTER (WHERE PULocationID IS NULL OR PULocationID IN (264, 265)) AS unknown_zone,
       COUNT(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) AS odd_flag
FROM taxi_trips GROUP BY 1
