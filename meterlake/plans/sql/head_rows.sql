-- The first 100 trips by pickup time (NULLs last), file name and row position.
SELECT * FROM taxi_trips
ORDER BY tpep_pickup_datetime ASC NULLS LAST, source_file, file_row
LIMIT 100
