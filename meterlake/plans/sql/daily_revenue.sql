-- Daily trip count and revenue of every raw trip with a pickup time.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       COUNT(VendorID) AS total_trips,
       COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END), 0.0) AS total_revenue
FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1
