-- Daily measures per pickup zone with the lookup's borough and zone names.
WITH rolled AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID,
           COUNT(VendorID) AS total_trips,
           CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS total_passengers,
           COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END), 0.0) AS total_revenue,
           AVG(CASE WHEN CAST(fare_amount AS VARCHAR) = 'nan' THEN NULL ELSE fare_amount END) AS avg_fare_amount
    FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT r.pickup_date, r.PULocationID, z.Borough, z.Zone, r.total_trips, r.total_passengers,
       r.total_revenue, r.avg_fare_amount
FROM rolled r LEFT JOIN taxi_zones z ON r.PULocationID = z.LocationID
