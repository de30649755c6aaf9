-- Trips without a NULL or NaN in any of the 18 trip columns.
SELECT * FROM taxi_trips
WHERE NOT (VendorID IS NULL)
  AND NOT (tpep_pickup_datetime IS NULL)
  AND NOT (tpep_dropoff_datetime IS NULL)
  AND NOT (passenger_count IS NULL)
  AND NOT (trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) = 'nan')
  AND NOT (RatecodeID IS NULL)
  AND NOT (store_and_fwd_flag IS NULL)
  AND NOT (PULocationID IS NULL)
  AND NOT (DOLocationID IS NULL)
  AND NOT (payment_type IS NULL)
  AND NOT (fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) = 'nan')
  AND NOT (extra IS NULL OR CAST(extra AS VARCHAR) = 'nan')
  AND NOT (mta_tax IS NULL OR CAST(mta_tax AS VARCHAR) = 'nan')
  AND NOT (tip_amount IS NULL OR CAST(tip_amount AS VARCHAR) = 'nan')
  AND NOT (tolls_amount IS NULL OR CAST(tolls_amount AS VARCHAR) = 'nan')
  AND NOT (improvement_surcharge IS NULL OR CAST(improvement_surcharge AS VARCHAR) = 'nan')
  AND NOT (total_amount IS NULL OR CAST(total_amount AS VARCHAR) = 'nan')
  AND NOT (congestion_surcharge IS NULL OR CAST(congestion_surcharge AS VARCHAR) = 'nan')
