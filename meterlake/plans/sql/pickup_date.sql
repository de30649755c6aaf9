-- Calendar date of every trip's pickup, keyed by file and row.
SELECT source_file, file_row, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM taxi_trips
