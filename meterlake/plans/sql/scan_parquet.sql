-- Every trip with NaN in DOUBLE columns read as NULL.
SELECT VendorID,
       tpep_pickup_datetime,
       tpep_dropoff_datetime,
       passenger_count,
       CASE WHEN CAST(trip_distance AS VARCHAR) = 'nan' THEN NULL ELSE trip_distance END AS trip_distance,
       RatecodeID,
       store_and_fwd_flag,
       PULocationID,
       DOLocationID,
       payment_type,
       CASE WHEN CAST(fare_amount AS VARCHAR) = 'nan' THEN NULL ELSE fare_amount END AS fare_amount,
       CASE WHEN CAST(extra AS VARCHAR) = 'nan' THEN NULL ELSE extra END AS extra,
       CASE WHEN CAST(mta_tax AS VARCHAR) = 'nan' THEN NULL ELSE mta_tax END AS mta_tax,
       CASE WHEN CAST(tip_amount AS VARCHAR) = 'nan' THEN NULL ELSE tip_amount END AS tip_amount,
       CASE WHEN CAST(tolls_amount AS VARCHAR) = 'nan' THEN NULL ELSE tolls_amount END AS tolls_amount,
       CASE WHEN CAST(improvement_surcharge AS VARCHAR) = 'nan' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
       CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END AS total_amount,
       CASE WHEN CAST(congestion_surcharge AS VARCHAR) = 'nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       source_month,
       source_file,
       file_row
FROM taxi_trips
