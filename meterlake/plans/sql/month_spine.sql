-- Every month from the first to the last Parquet delivery, numbered from 1.
WITH bounds AS (
    SELECT MIN(CAST(source_month || '-01' AS DATE)) AS lo, MAX(CAST(source_month || '-01' AS DATE)) AS hi
    FROM file_deliveries WHERE file_format = 'parquet'
), months AS (
    SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM bounds
)
SELECT strftime(m, '%Y-%m') AS source_month, CAST(ROW_NUMBER() OVER (ORDER BY m) AS INTEGER) AS attempt FROM months
