-- Backfill status from 2020-10, wanting 3 published months within 12 attempts.
WITH spine AS (
    SELECT strftime(m, '%Y-%m') AS source_month, CAST(ROW_NUMBER() OVER (ORDER BY m) AS INTEGER) AS attempt
    FROM (SELECT unnest(generate_series(TIMESTAMP '2020-10-01', TIMESTAMP '2021-09-01', INTERVAL 1 MONTH)) AS m)
), delivered AS (
    SELECT DISTINCT source_month FROM file_deliveries WHERE file_format = 'parquet'
), inputs AS (
    SELECT source_month, COUNT(*) AS input_rows FROM taxi_trips GROUP BY 1
), silver AS (
    SELECT source_month, COUNT(*) AS silver_rows FROM (SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source_month ORDER BY source_file, file_row) AS position
        FROM taxi_trips
    ) WHERE position <= 500000 AND NOT (VendorID IS NULL) AND NOT (tpep_pickup_datetime IS NULL) AND NOT (tpep_dropoff_datetime IS NULL) AND NOT (passenger_count IS NULL) AND NOT (trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) = 'nan') AND NOT (RatecodeID IS NULL) AND NOT (store_and_fwd_flag IS NULL) AND NOT (PULocationID IS NULL) AND NOT (DOLocationID IS NULL) AND NOT (payment_type IS NULL) AND NOT (fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) = 'nan') AND NOT (extra IS NULL OR CAST(extra AS VARCHAR) = 'nan') AND NOT (mta_tax IS NULL OR CAST(mta_tax AS VARCHAR) = 'nan') AND NOT (tip_amount IS NULL OR CAST(tip_amount AS VARCHAR) = 'nan') AND NOT (tolls_amount IS NULL OR CAST(tolls_amount AS VARCHAR) = 'nan') AND NOT (improvement_surcharge IS NULL OR CAST(improvement_surcharge AS VARCHAR) = 'nan') AND NOT (total_amount IS NULL OR CAST(total_amount AS VARCHAR) = 'nan') AND NOT (congestion_surcharge IS NULL OR CAST(congestion_surcharge AS VARCHAR) = 'nan')) GROUP BY 1
), scored AS (
    SELECT s.source_month, s.attempt,
           CASE WHEN d.source_month IS NULL THEN 'missing input'
                WHEN COALESCE(i.input_rows, 0) = 0 THEN 'empty input'
                WHEN COALESCE(v.silver_rows, 0) = 0 THEN 'empty silver' END AS reason
    FROM spine s LEFT JOIN delivered d USING (source_month) LEFT JOIN inputs i USING (source_month)
         LEFT JOIN silver v USING (source_month)
), counted AS (
    SELECT *, reason IS NULL AS published,
           COALESCE(SUM(CASE WHEN reason IS NULL THEN 1 ELSE 0 END)
                    OVER (ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS published_before
    FROM scored
)
SELECT source_month, attempt, published, reason FROM counted WHERE published_before < 3
