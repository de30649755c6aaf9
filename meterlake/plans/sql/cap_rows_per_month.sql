-- The first 500,000 rows of each source month by file name and row position.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_month, source_file, file_row
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY source_month ORDER BY source_file, file_row) AS position
    FROM taxi_trips
)
WHERE position <= 500000
