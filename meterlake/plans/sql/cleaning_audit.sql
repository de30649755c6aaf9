-- Rows and columns before and after cleaning for each CSV month.
WITH hdr AS (
    SELECT file_name,
           list_transform(string_split(line, ','), lambda x: trim(regexp_replace(x, '^"(.*)"$', '\1'))) AS header
    FROM trip_csv_lines WHERE line_number = 1
), data AS (
    SELECT l.file_name, l.line_number, string_split(l.line, ',') AS fields, h.header
    FROM trip_csv_lines l JOIN hdr h USING (file_name)
    WHERE l.line_number > 1 AND trim(l.line) <> ''
), quoted AS (
    SELECT file_name, line_number, len(fields) = len(header) AS count_ok,
           CASE WHEN list_position(header, 'VendorID') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'VendorID')], '^"(.*)"$', '\1') END AS q_VendorID,
           CASE WHEN list_position(header, 'tpep_pickup_datetime') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'tpep_pickup_datetime')], '^"(.*)"$', '\1') END AS q_tpep_pickup_datetime,
           CASE WHEN list_position(header, 'tpep_dropoff_datetime') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'tpep_dropoff_datetime')], '^"(.*)"$', '\1') END AS q_tpep_dropoff_datetime,
           CASE WHEN list_position(header, 'passenger_count') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'passenger_count')], '^"(.*)"$', '\1') END AS q_passenger_count,
           CASE WHEN list_position(header, 'trip_distance') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'trip_distance')], '^"(.*)"$', '\1') END AS q_trip_distance,
           CASE WHEN list_position(header, 'RatecodeID') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'RatecodeID')], '^"(.*)"$', '\1') END AS q_RatecodeID,
           CASE WHEN list_position(header, 'store_and_fwd_flag') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'store_and_fwd_flag')], '^"(.*)"$', '\1') END AS q_store_and_fwd_flag,
           CASE WHEN list_position(header, 'PULocationID') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'PULocationID')], '^"(.*)"$', '\1') END AS q_PULocationID,
           CASE WHEN list_position(header, 'DOLocationID') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'DOLocationID')], '^"(.*)"$', '\1') END AS q_DOLocationID,
           CASE WHEN list_position(header, 'payment_type') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'payment_type')], '^"(.*)"$', '\1') END AS q_payment_type,
           CASE WHEN list_position(header, 'fare_amount') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'fare_amount')], '^"(.*)"$', '\1') END AS q_fare_amount,
           CASE WHEN list_position(header, 'extra') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'extra')], '^"(.*)"$', '\1') END AS q_extra,
           CASE WHEN list_position(header, 'mta_tax') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'mta_tax')], '^"(.*)"$', '\1') END AS q_mta_tax,
           CASE WHEN list_position(header, 'tip_amount') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'tip_amount')], '^"(.*)"$', '\1') END AS q_tip_amount,
           CASE WHEN list_position(header, 'tolls_amount') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'tolls_amount')], '^"(.*)"$', '\1') END AS q_tolls_amount,
           CASE WHEN list_position(header, 'improvement_surcharge') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'improvement_surcharge')], '^"(.*)"$', '\1') END AS q_improvement_surcharge,
           CASE WHEN list_position(header, 'total_amount') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'total_amount')], '^"(.*)"$', '\1') END AS q_total_amount,
           CASE WHEN list_position(header, 'congestion_surcharge') IS NOT NULL THEN regexp_replace(fields[list_position(header, 'congestion_surcharge')], '^"(.*)"$', '\1') END AS q_congestion_surcharge
    FROM data
), raw AS (
    SELECT file_name, line_number, count_ok,
           CASE WHEN q_VendorID IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_VendorID END AS r_VendorID,
           CASE WHEN q_tpep_pickup_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_tpep_pickup_datetime END AS r_tpep_pickup_datetime,
           CASE WHEN q_tpep_dropoff_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_tpep_dropoff_datetime END AS r_tpep_dropoff_datetime,
           CASE WHEN q_passenger_count IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_passenger_count END AS r_passenger_count,
           CASE WHEN q_trip_distance IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_trip_distance END AS r_trip_distance,
           CASE WHEN q_RatecodeID IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_RatecodeID END AS r_RatecodeID,
           CASE WHEN q_store_and_fwd_flag IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_store_and_fwd_flag END AS r_store_and_fwd_flag,
           CASE WHEN q_PULocationID IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_PULocationID END AS r_PULocationID,
           CASE WHEN q_DOLocationID IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_DOLocationID END AS r_DOLocationID,
           CASE WHEN q_payment_type IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_payment_type END AS r_payment_type,
           CASE WHEN q_fare_amount IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_fare_amount END AS r_fare_amount,
           CASE WHEN q_extra IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_extra END AS r_extra,
           CASE WHEN q_mta_tax IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_mta_tax END AS r_mta_tax,
           CASE WHEN q_tip_amount IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_tip_amount END AS r_tip_amount,
           CASE WHEN q_tolls_amount IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_tolls_amount END AS r_tolls_amount,
           CASE WHEN q_improvement_surcharge IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_improvement_surcharge END AS r_improvement_surcharge,
           CASE WHEN q_total_amount IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_total_amount END AS r_total_amount,
           CASE WHEN q_congestion_surcharge IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE q_congestion_surcharge END AS r_congestion_surcharge
    FROM quoted
), typed AS (
    SELECT file_name, line_number, count_ok, r_VendorID, r_tpep_pickup_datetime, r_tpep_dropoff_datetime, r_passenger_count, r_trip_distance, r_RatecodeID, r_store_and_fwd_flag, r_PULocationID, r_DOLocationID, r_payment_type, r_fare_amount, r_extra, r_mta_tax, r_tip_amount, r_tolls_amount, r_improvement_surcharge, r_total_amount, r_congestion_surcharge,
           CASE WHEN regexp_full_match(trim(r_VendorID), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(r_VendorID), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS VendorID,
           CASE WHEN regexp_full_match(r_tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(r_tpep_pickup_datetime AS TIMESTAMP) END AS tpep_pickup_datetime,
           CASE WHEN regexp_full_match(r_tpep_dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(r_tpep_dropoff_datetime AS TIMESTAMP) END AS tpep_dropoff_datetime,
           CASE WHEN regexp_full_match(trim(r_passenger_count), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(r_passenger_count), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS passenger_count,
           CASE WHEN regexp_full_match(trim(r_trip_distance), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_trip_distance) AS DOUBLE) END AS trip_distance,
           CASE WHEN regexp_full_match(trim(r_RatecodeID), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(r_RatecodeID), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS RatecodeID,
           r_store_and_fwd_flag AS store_and_fwd_flag,
           CASE WHEN regexp_full_match(trim(r_PULocationID), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(r_PULocationID), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS PULocationID,
           CASE WHEN regexp_full_match(trim(r_DOLocationID), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(r_DOLocationID), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS DOLocationID,
           CASE WHEN regexp_full_match(trim(r_payment_type), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(trim(r_payment_type), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS payment_type,
           CASE WHEN regexp_full_match(trim(r_fare_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_fare_amount) AS DOUBLE) END AS fare_amount,
           CASE WHEN regexp_full_match(trim(r_extra), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_extra) AS DOUBLE) END AS extra,
           CASE WHEN regexp_full_match(trim(r_mta_tax), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_mta_tax) AS DOUBLE) END AS mta_tax,
           CASE WHEN regexp_full_match(trim(r_tip_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_tip_amount) AS DOUBLE) END AS tip_amount,
           CASE WHEN regexp_full_match(trim(r_tolls_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_tolls_amount) AS DOUBLE) END AS tolls_amount,
           CASE WHEN regexp_full_match(trim(r_improvement_surcharge), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_improvement_surcharge) AS DOUBLE) END AS improvement_surcharge,
           CASE WHEN regexp_full_match(trim(r_total_amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_total_amount) AS DOUBLE) END AS total_amount,
           CASE WHEN regexp_full_match(trim(r_congestion_surcharge), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(r_congestion_surcharge) AS DOUBLE) END AS congestion_surcharge
    FROM raw
), checked AS (
    SELECT *,
           NOT count_ok
            OR (r_VendorID IS NOT NULL AND VendorID IS NULL)
            OR (r_tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime IS NULL)
            OR (r_tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime IS NULL)
            OR (r_passenger_count IS NOT NULL AND passenger_count IS NULL)
            OR (r_trip_distance IS NOT NULL AND trip_distance IS NULL)
            OR (r_RatecodeID IS NOT NULL AND RatecodeID IS NULL)
            OR (r_store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag IS NULL)
            OR (r_PULocationID IS NOT NULL AND PULocationID IS NULL)
            OR (r_DOLocationID IS NOT NULL AND DOLocationID IS NULL)
            OR (r_payment_type IS NOT NULL AND payment_type IS NULL)
            OR (r_fare_amount IS NOT NULL AND fare_amount IS NULL)
            OR (r_extra IS NOT NULL AND extra IS NULL)
            OR (r_mta_tax IS NOT NULL AND mta_tax IS NULL)
            OR (r_tip_amount IS NOT NULL AND tip_amount IS NULL)
            OR (r_tolls_amount IS NOT NULL AND tolls_amount IS NULL)
            OR (r_improvement_surcharge IS NOT NULL AND improvement_surcharge IS NULL)
            OR (r_total_amount IS NOT NULL AND total_amount IS NULL)
            OR (r_congestion_surcharge IS NOT NULL AND congestion_surcharge IS NULL) AS rejected,
           NOT count_ok OR (r_tpep_pickup_datetime IS NOT NULL AND tpep_pickup_datetime IS NULL) OR (r_tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime IS NULL) AS time_failing
    FROM typed
), months AS (SELECT DISTINCT file_name, source_month FROM file_deliveries), with_month AS (
    SELECT c.*, m.source_month FROM checked c LEFT JOIN months m USING (file_name)
), status AS (
    SELECT source_month, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE rejected) > 0 AS failed
    FROM with_month GROUP BY 1
), cleaned AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, source_month
    FROM with_month
    WHERE source_month IN (SELECT source_month FROM status WHERE NOT failed)
      AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) <> 'nan'
      AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) <> 'nan'
), after AS (SELECT source_month, COUNT(*) AS rows_after FROM cleaned GROUP BY 1)
SELECT s.source_month, CAST(s.rows_before AS BIGINT) AS rows_before, CAST(18 AS INTEGER) AS cols_before,
       CASE WHEN NOT s.failed THEN CAST(COALESCE(a.rows_after, 0) AS BIGINT) END AS rows_after,
       CASE WHEN NOT s.failed THEN CAST(19 AS INTEGER) END AS cols_after,
       s.failed
FROM status s LEFT JOIN after a USING (source_month)
