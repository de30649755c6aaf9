-- Vendor, pickup and total (NaN total as NULL) of every trip.
SELECT VendorID, tpep_pickup_datetime, CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END AS total_amount
FROM taxi_trips
