WITH t AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS d, hour(tpep_pickup_datetime) AS h, *,
         CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN CAST(total_amount AS DECIMAL(28, 6)) END AS amount
  FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
), days AS (
  SELECT d, round(coalesce(sum(amount), 0), 2) AS revenue FROM t GROUP BY d
), pairs AS (
  SELECT a.d, a.revenue - b.revenue AS day_change FROM days a JOIN days b ON a.d = b.d + 7
), v AS (
  SELECT d, 'PULocationID' AS dimension, PULocationID AS value, amount FROM t
  UNION ALL SELECT d, 'DOLocationID', DOLocationID, amount FROM t
  UNION ALL SELECT d, 'payment_type', payment_type, amount FROM t
  UNION ALL SELECT d, 'RatecodeID', RatecodeID, amount FROM t
  UNION ALL SELECT d, 'VendorID', VendorID, amount FROM t
  UNION ALL SELECT d, 'pickup_hour', h, amount FROM t
), s AS (
  SELECT d, dimension, value, round(coalesce(sum(amount), 0), 2) AS revenue FROM v GROUP BY ALL
), c AS (
  SELECT coalesce(a.d, b.d + 7) AS d, coalesce(a.dimension, b.dimension) AS dimension, coalesce(a.value, b.value) AS value,
         coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS change
  FROM s a FULL JOIN s b ON a.d = b.d + 7 AND a.dimension = b.dimension AND a.value IS NOT DISTINCT FROM b.value
)
SELECT d AS pickup_date, dimension, value, CAST(change AS DOUBLE) AS revenue_change, CAST(day_change AS DOUBLE) AS day_change
FROM c JOIN pairs USING (d)
QUALIFY row_number() OVER (
  PARTITION BY d, dimension ORDER BY CASE WHEN day_change >= 0 THEN -change ELSE change END, value NULLS LAST
) = 1
