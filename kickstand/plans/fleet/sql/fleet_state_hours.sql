WITH spans AS (
    SELECT vehicle_id, vendor_code, state, changed_utc + INTERVAL 3 HOUR AS since,
           coalesce(next_utc + INTERVAL 3 HOUR, (max(since) OVER ())::DATE + INTERVAL 1 DAY) AS until
    FROM $vehicle_spans
), days AS (
    SELECT *, unnest(range(since::DATE, until, INTERVAL 1 DAY)) AS midnight
    FROM spans WHERE state IN ('available', 'discharged', 'repair', 'stored') AND until > since
), timed AS (
    SELECT *, date_diff('microsecond', greatest(since, midnight), least(until, midnight + INTERVAL 1 DAY)) AS ticks
    FROM days
)
SELECT midnight::DATE AS dt, vendor_code, count(DISTINCT vehicle_id) AS vehicles,
       sum(if(state = 'available', ticks, 0)) / 3600e6 AS available_hours,
       sum(if(state = 'discharged', ticks, 0)) / 3600e6 AS discharged_hours,
       sum(if(state = 'repair', ticks, 0)) / 3600e6 AS repair_hours,
       sum(if(state = 'stored', ticks, 0)) / 3600e6 AS stored_hours,
       available_hours / nullif(available_hours + discharged_hours, 0) AS availability
FROM timed
GROUP BY dt, vendor_code
