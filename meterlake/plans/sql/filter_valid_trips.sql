-- Trips with positive distance and fare; NULL and NaN fail.
SELECT * FROM taxi_trips
WHERE trip_distance > 0 AND CAST(trip_distance AS VARCHAR) <> 'nan'
  AND fare_amount > 0 AND CAST(fare_amount AS VARCHAR) <> 'nan'
