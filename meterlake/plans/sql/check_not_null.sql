-- NULL count of every trip column; NaN counts as a value.
SELECT 'VendorID' AS column_name, COUNT(*) FILTER (WHERE VendorID IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, COUNT(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'passenger_count' AS column_name, COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'trip_distance' AS column_name, COUNT(*) FILTER (WHERE trip_distance IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'RatecodeID' AS column_name, COUNT(*) FILTER (WHERE RatecodeID IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, COUNT(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'PULocationID' AS column_name, COUNT(*) FILTER (WHERE PULocationID IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'DOLocationID' AS column_name, COUNT(*) FILTER (WHERE DOLocationID IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'payment_type' AS column_name, COUNT(*) FILTER (WHERE payment_type IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'fare_amount' AS column_name, COUNT(*) FILTER (WHERE fare_amount IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'extra' AS column_name, COUNT(*) FILTER (WHERE extra IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'mta_tax' AS column_name, COUNT(*) FILTER (WHERE mta_tax IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'tip_amount' AS column_name, COUNT(*) FILTER (WHERE tip_amount IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'tolls_amount' AS column_name, COUNT(*) FILTER (WHERE tolls_amount IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'improvement_surcharge' AS column_name, COUNT(*) FILTER (WHERE improvement_surcharge IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'total_amount' AS column_name, COUNT(*) FILTER (WHERE total_amount IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'congestion_surcharge' AS column_name, COUNT(*) FILTER (WHERE congestion_surcharge IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'source_month' AS column_name, COUNT(*) FILTER (WHERE source_month IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'source_file' AS column_name, COUNT(*) FILTER (WHERE source_file IS NULL) AS null_count FROM taxi_trips
UNION ALL
SELECT 'file_row' AS column_name, COUNT(*) FILTER (WHERE file_row IS NULL) AS null_count FROM taxi_trips
