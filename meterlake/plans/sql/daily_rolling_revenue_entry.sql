-- Daily revenue of cleaned trips (distinct trips, positive distance and fare) with a 7-row moving average.
WITH distinct_trips AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
        trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        total_amount, congestion_surcharge
    FROM taxi_trips
), valid AS (
    SELECT * FROM distinct_trips
    WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) <> 'nan'
      AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) <> 'nan'
      AND tpep_pickup_datetime IS NOT NULL
), daily AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           COUNT(VendorID) AS total_trips,
           COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END), 0.0) AS total_revenue
    FROM valid GROUP BY 1
)
SELECT pickup_date, total_trips, total_revenue,
       AVG(total_revenue) OVER (ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d_revenue
FROM daily
