-- Health of every month from the first to the last Parquet delivery.
WITH delivered AS (
    SELECT source_month, COUNT(DISTINCT file_name) AS files
    FROM file_deliveries WHERE file_format = 'parquet' GROUP BY 1
), bounds AS (
    SELECT MIN(CAST(source_month || '-01' AS DATE)) AS lo, MAX(CAST(source_month || '-01' AS DATE)) AS hi FROM delivered
), spine AS (
    SELECT strftime(m, '%Y-%m') AS source_month
    FROM (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM bounds)
), stats AS (
    SELECT source_month, COUNT(*) AS row_count,
           COUNT(*) FILTER (WHERE NOT (VendorID IS NULL) AND NOT (tpep_pickup_datetime IS NULL) AND NOT (tpep_dropoff_datetime IS NULL) AND NOT (passenger_count IS NULL) AND NOT (trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) = 'nan') AND NOT (RatecodeID IS NULL) AND NOT (store_and_fwd_flag IS NULL) AND NOT (PULocationID IS NULL) AND NOT (DOLocationID IS NULL) AND NOT (payment_type IS NULL) AND NOT (fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) = 'nan') AND NOT (extra IS NULL OR CAST(extra AS VARCHAR) = 'nan') AND NOT (mta_tax IS NULL OR CAST(mta_tax AS VARCHAR) = 'nan') AND NOT (tip_amount IS NULL OR CAST(tip_amount AS VARCHAR) = 'nan') AND NOT (tolls_amount IS NULL OR CAST(tolls_amount AS VARCHAR) = 'nan') AND NOT (improvement_surcharge IS NULL OR CAST(improvement_surcharge AS VARCHAR) = 'nan') AND NOT (total_amount IS NULL OR CAST(total_amount AS VARCHAR) = 'nan') AND NOT (congestion_surcharge IS NULL OR CAST(congestion_surcharge AS VARCHAR) = 'nan')) AS complete_rows,
           COUNT(*) FILTER (WHERE NOT (DOLocationID IS NULL)) AS p_DOLocationID,
           COUNT(*) FILTER (WHERE NOT (PULocationID IS NULL)) AS p_PULocationID,
           COUNT(*) FILTER (WHERE NOT (RatecodeID IS NULL)) AS p_RatecodeID,
           COUNT(*) FILTER (WHERE NOT (VendorID IS NULL)) AS p_VendorID,
           COUNT(*) FILTER (WHERE NOT (congestion_surcharge IS NULL OR CAST(congestion_surcharge AS VARCHAR) = 'nan')) AS p_congestion_surcharge,
           COUNT(*) FILTER (WHERE NOT (extra IS NULL OR CAST(extra AS VARCHAR) = 'nan')) AS p_extra,
           COUNT(*) FILTER (WHERE NOT (fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) = 'nan')) AS p_fare_amount,
           COUNT(*) FILTER (WHERE NOT (improvement_surcharge IS NULL OR CAST(improvement_surcharge AS VARCHAR) = 'nan')) AS p_improvement_surcharge,
           COUNT(*) FILTER (WHERE NOT (mta_tax IS NULL OR CAST(mta_tax AS VARCHAR) = 'nan')) AS p_mta_tax,
           COUNT(*) FILTER (WHERE NOT (passenger_count IS NULL)) AS p_passenger_count,
           COUNT(*) FILTER (WHERE NOT (payment_type IS NULL)) AS p_payment_type,
           COUNT(*) FILTER (WHERE NOT (store_and_fwd_flag IS NULL)) AS p_store_and_fwd_flag,
           COUNT(*) FILTER (WHERE NOT (tip_amount IS NULL OR CAST(tip_amount AS VARCHAR) = 'nan')) AS p_tip_amount,
           COUNT(*) FILTER (WHERE NOT (tolls_amount IS NULL OR CAST(tolls_amount AS VARCHAR) = 'nan')) AS p_tolls_amount,
           COUNT(*) FILTER (WHERE NOT (total_amount IS NULL OR CAST(total_amount AS VARCHAR) = 'nan')) AS p_total_amount,
           COUNT(*) FILTER (WHERE NOT (tpep_dropoff_datetime IS NULL)) AS p_tpep_dropoff_datetime,
           COUNT(*) FILTER (WHERE NOT (tpep_pickup_datetime IS NULL)) AS p_tpep_pickup_datetime,
           COUNT(*) FILTER (WHERE NOT (trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) = 'nan')) AS p_trip_distance
    FROM taxi_trips GROUP BY 1
)
SELECT s.source_month,
       CAST(COALESCE(d.files, 0) AS BIGINT) AS files,
       CAST(COALESCE(t.row_count, 0) AS BIGINT) AS row_count,
       CAST(COALESCE(t.complete_rows, 0) AS BIGINT) AS complete_rows,
       list_filter([
        CASE WHEN p_DOLocationID = 0 THEN 'DOLocationID' END,
        CASE WHEN p_PULocationID = 0 THEN 'PULocationID' END,
        CASE WHEN p_RatecodeID = 0 THEN 'RatecodeID' END,
        CASE WHEN p_VendorID = 0 THEN 'VendorID' END,
        CASE WHEN p_congestion_surcharge = 0 THEN 'congestion_surcharge' END,
        CASE WHEN p_extra = 0 THEN 'extra' END,
        CASE WHEN p_fare_amount = 0 THEN 'fare_amount' END,
        CASE WHEN p_improvement_surcharge = 0 THEN 'improvement_surcharge' END,
        CASE WHEN p_mta_tax = 0 THEN 'mta_tax' END,
        CASE WHEN p_passenger_count = 0 THEN 'passenger_count' END,
        CASE WHEN p_payment_type = 0 THEN 'payment_type' END,
        CASE WHEN p_store_and_fwd_flag = 0 THEN 'store_and_fwd_flag' END,
        CASE WHEN p_tip_amount = 0 THEN 'tip_amount' END,
        CASE WHEN p_tolls_amount = 0 THEN 'tolls_amount' END,
        CASE WHEN p_total_amount = 0 THEN 'total_amount' END,
        CASE WHEN p_tpep_dropoff_datetime = 0 THEN 'tpep_dropoff_datetime' END,
        CASE WHEN p_tpep_pickup_datetime = 0 THEN 'tpep_pickup_datetime' END,
        CASE WHEN p_trip_distance = 0 THEN 'trip_distance' END
       ], lambda x: x IS NOT NULL) AS null_columns,
       CASE WHEN COALESCE(d.files, 0) = 0 THEN 'missing'
            WHEN COALESCE(t.row_count, 0) = 0 THEN 'empty'
            WHEN COALESCE(t.complete_rows, 0) = 0 THEN 'incomplete'
            ELSE 'ok' END AS status
FROM spine s LEFT JOIN delivered d USING (source_month) LEFT JOIN stats t USING (source_month)
