-- Warehouse and raw trips side by side for every date of either.
WITH w AS (
    SELECT pickup_date, COUNT(*) AS warehouse_rows, MAX(total_trips) AS warehouse_trips, MAX(total_revenue) AS warehouse_revenue
    FROM daily_metrics_final GROUP BY pickup_date
), l AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(VendorID) AS lake_trips,
           COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN total_amount END), 0.0) AS lake_revenue
    FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
)
SELECT COALESCE(w.pickup_date, l.pickup_date) AS pickup_date, COALESCE(warehouse_rows, 0) AS warehouse_rows,
       warehouse_trips, lake_trips, warehouse_revenue, lake_revenue,
       CASE WHEN lake_trips IS NULL THEN 'not in lake' WHEN warehouse_rows IS NULL THEN 'not in warehouse'
            WHEN warehouse_trips = lake_trips AND ABS(warehouse_revenue - lake_revenue) < 0.005 THEN 'equal'
            ELSE 'different' END AS status
FROM w FULL JOIN l ON w.pickup_date = l.pickup_date
