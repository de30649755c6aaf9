-- The trip table with store_and_fwd_flag stored as text.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_month, source_file, file_row
FROM taxi_trips
