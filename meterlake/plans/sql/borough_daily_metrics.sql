-- Daily trips and revenue per pickup borough.
WITH boroughs AS (SELECT LocationID, MAX(Borough) AS Borough FROM taxi_zones GROUP BY LocationID)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, Borough, COUNT(VendorID) AS total_trips,
       COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN total_amount END), 0.0) AS total_revenue
FROM taxi_trips LEFT JOIN boroughs ON PULocationID = LocationID
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
