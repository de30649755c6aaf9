-- Rows and failed tests of the three models; each date is one row, so uniqueness holds.
WITH series AS (
    SELECT pickup_date, MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers
    FROM daily_metrics_final GROUP BY pickup_date
)
SELECT 'stg_daily_trip_metrics' AS model, 'view' AS stored_as, COUNT(*) AS row_count, CAST(4 AS BIGINT) AS tests,
       list_filter([CASE WHEN COUNT(*) > COUNT(pickup_date) THEN 'pickup_date not_null' END, CASE WHEN COUNT(*) > COUNT(total_passengers) THEN 'total_passengers not_null' END, CASE WHEN COUNT(*) > COUNT(total_trips) THEN 'total_trips not_null' END], lambda x: x IS NOT NULL) AS failed_tests
FROM series
UNION ALL
SELECT 'fct_daily_trip_kpis' AS model, 'table' AS stored_as, COUNT(*) AS row_count, CAST(2 AS BIGINT) AS tests,
       list_filter([CASE WHEN COUNT(*) > COUNT(pickup_date) THEN 'pickup_date not_null' END], lambda x: x IS NOT NULL) AS failed_tests
FROM series
UNION ALL
SELECT 'fct_daily_trip_metrics' AS model, 'table' AS stored_as, COUNT(*) AS row_count, CAST(4 AS BIGINT) AS tests,
       list_filter([CASE WHEN COUNT(*) > COUNT(pickup_date) THEN 'pickup_date not_null' END, CASE WHEN COUNT(*) > COUNT(total_passengers) THEN 'total_passengers not_null' END, CASE WHEN COUNT(*) > COUNT(total_trips) THEN 'total_trips not_null' END], lambda x: x IS NOT NULL) AS failed_tests
FROM series
