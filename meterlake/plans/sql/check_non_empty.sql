-- Trip input status of the 12 months from 2020-10.
WITH spine AS (
    SELECT strftime(m, '%Y-%m') AS source_month
    FROM (SELECT unnest(generate_series(TIMESTAMP '2020-10-01', TIMESTAMP '2021-09-01', INTERVAL 1 MONTH)) AS m)
), counts AS (
    SELECT source_month, COUNT(*) AS row_count FROM taxi_trips GROUP BY 1
), delivered AS (
    SELECT DISTINCT source_month FROM file_deliveries WHERE file_format = 'parquet'
)
SELECT s.source_month, CAST(COALESCE(c.row_count, 0) AS BIGINT) AS row_count,
       CASE WHEN d.source_month IS NULL THEN 'missing'
            WHEN COALESCE(c.row_count, 0) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM spine s LEFT JOIN counts c USING (source_month) LEFT JOIN delivered d USING (source_month)
