-- Per pickup zone: daily revenue with day change, 7-row moving average and z-score.
WITH rolled AS (
    SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           COUNT(VendorID) AS total_trips,
           COALESCE(SUM(CASE WHEN CAST(total_amount AS VARCHAR) = 'nan' THEN NULL ELSE total_amount END), 0.0) AS total_revenue
    FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT PULocationID, pickup_date, total_trips, total_revenue,
       total_revenue - LAG(total_revenue) OVER (PARTITION BY PULocationID ORDER BY pickup_date) AS revenue_diff_day,
       AVG(total_revenue) OVER (PARTITION BY PULocationID ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_7d_revenue,
       (total_revenue - AVG(total_revenue) OVER (PARTITION BY PULocationID))
         / NULLIF(STDDEV_SAMP(total_revenue) OVER (PARTITION BY PULocationID), 0) AS revenue_z_score
FROM rolled
