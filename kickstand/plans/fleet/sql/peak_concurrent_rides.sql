WITH ride_days AS (
    SELECT *, unnest(range(local_day - INTERVAL 3 HOUR, ended_utc, INTERVAL 1 DAY)) AS midnight
    FROM $known_rides WHERE ended_utc > created_utc
), scoped AS (
    SELECT level, if(level = 'vendor', vendor_code, NULL) AS vendor_code, (midnight + INTERVAL 3 HOUR)::DATE AS dt,
           unnest([greatest(created_utc, midnight), ended_utc]) AS instant, unnest([1, -1]) AS step
    FROM ride_days, (VALUES ('vendor'), ('network')) AS levels(level)
), counted AS (
    SELECT *, sum(step) OVER (PARTITION BY level, vendor_code, dt ORDER BY instant) AS under_way FROM scoped
)
SELECT level, dt, vendor_code, count(*) FILTER (step = 1) AS rides, max(under_way)::BIGINT AS peak,
       first(instant ORDER BY under_way DESC, instant) AS peak_utc
FROM counted
GROUP BY ALL
