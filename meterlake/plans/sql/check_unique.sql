-- Warehouse dates occurring in more than one row.
SELECT pickup_date, COUNT(*) AS row_count
FROM daily_metrics_final WHERE pickup_date IS NOT NULL
GROUP BY pickup_date HAVING COUNT(*) > 1
