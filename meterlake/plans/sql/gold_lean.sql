-- Trips and revenue per source month and pickup date of rows with vendor, pickup and total.
SELECT source_month, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           COUNT(*) AS total_trips, SUM(total) AS total_revenue
    FROM (SELECT source_month, VendorID, tpep_pickup_datetime, CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END AS total FROM taxi_trips)
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND total IS NOT NULL
    GROUP BY 1, 2
