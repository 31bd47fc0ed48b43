WITH arrivals AS (
    SELECT 'payments' AS table_name, payment_id, created_utc, loaded_utc FROM payments
    UNION
    SELECT 'rides', ride_id, created_utc, loaded_utc FROM rides
), timed AS (
    SELECT table_name, CAST(created_utc + INTERVAL 3 HOUR AS DATE) + INTERVAL 29 HOUR AS first_run,
           len(generate_series(first_run, loaded_utc, INTERVAL 1 DAY))::INTEGER AS days_late
    FROM arrivals
)
SELECT table_name, days_late, count(*) AS arrived_rows,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY table_name)
           AS share_arrived
FROM timed
GROUP BY table_name, days_late
