WITH v AS (
  SELECT source_month AS m, 'trip_distance' AS c, CASE WHEN CAST(trip_distance AS VARCHAR) <> 'nan' THEN trip_distance END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'fare_amount' AS c, CASE WHEN CAST(fare_amount AS VARCHAR) <> 'nan' THEN fare_amount END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'extra' AS c, CASE WHEN CAST(extra AS VARCHAR) <> 'nan' THEN extra END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'mta_tax' AS c, CASE WHEN CAST(mta_tax AS VARCHAR) <> 'nan' THEN mta_tax END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'tip_amount' AS c, CASE WHEN CAST(tip_amount AS VARCHAR) <> 'nan' THEN tip_amount END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'tolls_amount' AS c, CASE WHEN CAST(tolls_amount AS VARCHAR) <> 'nan' THEN tolls_amount END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'improvement_surcharge' AS c, CASE WHEN CAST(improvement_surcharge AS VARCHAR) <> 'nan' THEN improvement_surcharge END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'total_amount' AS c, CASE WHEN CAST(total_amount AS VARCHAR) <> 'nan' THEN total_amount END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month AS m, 'congestion_surcharge' AS c, CASE WHEN CAST(congestion_surcharge AS VARCHAR) <> 'nan' THEN congestion_surcharge END AS x, NULL::VARCHAR AS s FROM taxi_trips
  UNION ALL SELECT source_month, 'VendorID', NULL, CAST(VendorID AS VARCHAR) FROM taxi_trips
  UNION ALL SELECT source_month, 'passenger_count', NULL, CAST(passenger_count AS VARCHAR) FROM taxi_trips
  UNION ALL SELECT source_month, 'RatecodeID', NULL, CAST(RatecodeID AS VARCHAR) FROM taxi_trips
  UNION ALL SELECT source_month, 'store_and_fwd_flag', NULL, CAST(store_and_fwd_flag AS VARCHAR) FROM taxi_trips
  UNION ALL SELECT source_month, 'PULocationID', NULL, CAST(PULocationID AS VARCHAR) FROM taxi_trips
  UNION ALL SELECT source_month, 'DOLocationID', NULL, CAST(DOLocationID AS VARCHAR) FROM taxi_trips
  UNION ALL SELECT source_month, 'payment_type', NULL, CAST(payment_type AS VARCHAR) FROM taxi_trips
), months AS (
  SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT source_month AS m FROM taxi_trips)
), n AS (
  SELECT m, c, count(*) AS total, count(x) + count(s) AS present FROM v GROUP BY m, c
), w AS (
  SELECT m, c, x, s, count(*) / any_value(n.present) AS share FROM v JOIN n USING (m, c) WHERE x IS NOT NULL OR s IS NOT NULL GROUP BY m, c, x, s
), g AS (
  SELECT m, c, x, s, sum(share) AS gap FROM (
    SELECT m, c, x, s, share FROM w
    UNION ALL SELECT months.m, c, x, s, -share FROM w JOIN months ON months.p = w.m
  ) GROUP BY m, c, x, s
), r AS (
  SELECT m, c, s, gap, sum(gap) OVER (PARTITION BY m, c ORDER BY x ROWS UNBOUNDED PRECEDING) AS so_far FROM g
), d AS (
  SELECT m, c, CASE WHEN count(s) > 0 THEN sum(abs(gap)) / 2 ELSE max(abs(so_far)) END AS drift FROM r GROUP BY m, c
)
SELECT a.m AS source_month, a.c AS column_name, months.p AS previous_month,
       1 - a.present / a.total AS missing_share, 1 - b.present / b.total AS previous_missing_share,
       CASE WHEN a.present > 0 AND b.present > 0 THEN d.drift END AS drift
FROM n a JOIN months ON a.m = months.m JOIN n b ON b.m = months.p AND b.c = a.c LEFT JOIN d ON d.m = a.m AND d.c = a.c
