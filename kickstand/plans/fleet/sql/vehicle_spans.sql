-- Each state change once, with the time of its vehicle's next, or null.
SELECT *, lead(changed_utc) OVER (PARTITION BY vehicle_id ORDER BY changed_utc, change_id) AS next_utc
FROM (SELECT DISTINCT * FROM vehicle_states WHERE vehicle_id IS NOT NULL)
