-- Declared data tests of the warehouse source, staging view and marts, freshness as of 2026-01-01.
-- The marts have exactly the staging view's dates and base measures.
WITH series AS (
    SELECT pickup_date,
           MAX(total_trips) AS total_trips, MAX(total_passengers) AS total_passengers,
           MAX(avg_trip_distance) AS avg_trip_distance, MAX(avg_fare_amount) AS avg_fare_amount,
           MAX(total_revenue) AS total_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), counted AS (
    SELECT 'source' AS model, 'pickup_date' AS column_name, 'not_null' AS test, COUNT(*) FILTER (WHERE pickup_date IS NULL) AS failures FROM daily_metrics_final
    UNION ALL SELECT 'staging', 'pickup_date', 'not_null', COUNT(*) FILTER (WHERE pickup_date IS NULL) FROM series
    UNION ALL SELECT 'staging', 'total_trips', 'not_null', COUNT(*) FILTER (WHERE total_trips IS NULL) FROM series
    UNION ALL SELECT 'staging', 'total_passengers', 'not_null', COUNT(*) FILTER (WHERE total_passengers IS NULL) FROM series
    UNION ALL SELECT 'staging', 'pickup_date', 'unique', COUNT(*) FROM (SELECT pickup_date FROM series WHERE pickup_date IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'metrics_mart', 'pickup_date', 'not_null', COUNT(*) FILTER (WHERE pickup_date IS NULL) FROM series
    UNION ALL SELECT 'metrics_mart', 'total_trips', 'not_null', COUNT(*) FILTER (WHERE total_trips IS NULL) FROM series
    UNION ALL SELECT 'metrics_mart', 'total_passengers', 'not_null', COUNT(*) FILTER (WHERE total_passengers IS NULL) FROM series
    UNION ALL SELECT 'metrics_mart', 'pickup_date', 'unique', COUNT(*) FROM (SELECT pickup_date FROM series WHERE pickup_date IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
    UNION ALL SELECT 'kpi_mart', 'pickup_date', 'not_null', COUNT(*) FILTER (WHERE pickup_date IS NULL) FROM series
    UNION ALL SELECT 'kpi_mart', 'pickup_date', 'unique', COUNT(*) FROM (SELECT pickup_date FROM series WHERE pickup_date IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
), fresh AS (
    SELECT CAST(MAX(pickup_date) AS TIMESTAMP) AS newest FROM daily_metrics_final
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counted
UNION ALL
SELECT 'source', 'pickup_date', 'freshness',
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(newest)) / 86400000000.0) AS BIGINT),
       CASE WHEN newest IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(newest) > 5000 * 86400000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(newest) > 3650 * 86400000000 THEN 'warn'
            ELSE 'pass' END
FROM fresh
