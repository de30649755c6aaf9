-- Drop-off minus pickup in fractional minutes.
SELECT source_file, file_row,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS trip_duration_min
FROM taxi_trips
