-- Vendor, pickup and total of trips that have all three (NaN total is missing).
SELECT * FROM (
    SELECT VendorID, tpep_pickup_datetime, CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END AS total_amount FROM taxi_trips
)
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
