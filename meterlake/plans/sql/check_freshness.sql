-- Age of the newest warehouse date against 2026-01-01 00:00.
WITH newest AS (SELECT CAST(MAX(pickup_date) AS TIMESTAMP) AS newest FROM daily_metrics_final),
aged AS (SELECT newest, epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(newest) AS micros FROM newest)
SELECT newest, CAST(floor(micros / 86400000000.0) AS BIGINT) AS age_days,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN micros > 5000 * 86400000000 THEN 'error'
            WHEN micros > 3650 * 86400000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM aged
