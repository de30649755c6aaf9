-- Key metrics over the distinct valid trips of both delivery formats.
WITH csv AS (
{scan_csv_typed}
), landed AS (
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, CASE WHEN CAST(trip_distance AS VARCHAR) <> 'nan' THEN trip_distance END AS trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, CASE WHEN CAST(fare_amount AS VARCHAR) <> 'nan' THEN fare_amount END AS fare_amount, CASE WHEN CAST(extra AS VARCHAR) <> 'nan' THEN extra END AS extra, CASE WHEN CAST(mta_tax AS VARCHAR) <> 'nan' THEN mta_tax END AS mta_tax, CASE WHEN CAST(tip_amount AS VARCHAR) <> 'nan' THEN tip_amount END AS tip_amount, CASE WHEN CAST(tolls_amount AS VARCHAR) <> 'nan' THEN tolls_amount END AS tolls_amount, CASE WHEN CAST(improvement_surcharge AS VARCHAR) <> 'nan' THEN improvement_surcharge END AS improvement_surcharge, CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN total_amount END AS total_amount, CASE WHEN CAST(congestion_surcharge AS VARCHAR) <> 'nan' THEN congestion_surcharge END AS congestion_surcharge FROM taxi_trips
    UNION
    SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, CASE WHEN CAST(trip_distance AS VARCHAR) <> 'nan' THEN trip_distance END AS trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, CASE WHEN CAST(fare_amount AS VARCHAR) <> 'nan' THEN fare_amount END AS fare_amount, CASE WHEN CAST(extra AS VARCHAR) <> 'nan' THEN extra END AS extra, CASE WHEN CAST(mta_tax AS VARCHAR) <> 'nan' THEN mta_tax END AS mta_tax, CASE WHEN CAST(tip_amount AS VARCHAR) <> 'nan' THEN tip_amount END AS tip_amount, CASE WHEN CAST(tolls_amount AS VARCHAR) <> 'nan' THEN tolls_amount END AS tolls_amount, CASE WHEN CAST(improvement_surcharge AS VARCHAR) <> 'nan' THEN improvement_surcharge END AS improvement_surcharge, CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN total_amount END AS total_amount, CASE WHEN CAST(congestion_surcharge AS VARCHAR) <> 'nan' THEN congestion_surcharge END AS congestion_surcharge FROM csv
), daily AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COALESCE(SUM(total_amount), 0.0) AS total_revenue,
           COUNT(VendorID) AS total_trips, CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers
    FROM landed WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount > 0 GROUP BY 1
), weeks AS (
    SELECT isoyear(pickup_date) AS y, week(pickup_date) AS w, SUM(total_revenue) AS revenue FROM daily GROUP BY 1, 2
), growth AS (
    SELECT y, w, revenue / NULLIF(LAG(revenue) OVER (ORDER BY y, w), 0) - 1 AS week_over_week_growth FROM weeks
)
SELECT pickup_date, total_revenue, total_trips, total_passengers,
       total_revenue / NULLIF(total_trips, 0) AS revenue_per_trip, total_revenue / NULLIF(total_passengers, 0) AS revenue_per_passenger,
       total_revenue - LAG(total_revenue) OVER (ORDER BY pickup_date) AS revenue_diff_day,
       AVG(total_revenue) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS rolling_avg_7d_revenue, week_over_week_growth
FROM daily JOIN growth ON y = isoyear(pickup_date) AND w = week(pickup_date)
