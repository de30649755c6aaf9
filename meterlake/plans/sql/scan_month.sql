-- Every row of source month 2021-03.
SELECT * FROM taxi_trips WHERE source_month = '2021-03'
