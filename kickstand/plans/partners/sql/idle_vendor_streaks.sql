WITH idle AS (
    SELECT *, dt - (row_number() OVER (PARTITION BY company, vendor_code ORDER BY dt))::INTEGER AS streak
    FROM $partner_kpis
    WHERE gmv_rides = 0 AND gmv_pass = 0
), streaks AS (
    SELECT company, vendor_code, min(dt) AS first_day, max(dt) AS last_day, count(*) AS n_days,
           sum(fleet_work)::BIGINT AS vehicle_days
    FROM idle GROUP BY company, vendor_code, streak HAVING n_days >= 3
)
SELECT s.*, min(a.dt) AS resumed_on
FROM streaks AS s
LEFT JOIN $active_vendor_days AS a ON a.company = s.company AND a.vendor_code = s.vendor_code AND a.dt > s.last_day
GROUP BY ALL
