-- Departures from and arrivals at each zone per clock hour, over distinct trips.
WITH trips AS (
    SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge FROM taxi_trips
), ends AS (
    SELECT PULocationID AS LocationID, date_trunc('hour', tpep_pickup_datetime) AS hour, 1 AS leaves FROM trips
    UNION ALL
    SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0 FROM trips
)
SELECT LocationID, hour, CAST(SUM(leaves) AS BIGINT) AS departures, CAST(COUNT(*) - SUM(leaves) AS BIGINT) AS arrivals,
       CAST(COUNT(*) - 2 * SUM(leaves) AS BIGINT) AS net_arrivals
FROM ends
WHERE LocationID IS NOT NULL AND hour IS NOT NULL
GROUP BY 1, 2
