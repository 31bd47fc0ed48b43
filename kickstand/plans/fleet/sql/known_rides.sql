-- The rides that have details, once each.
SELECT *, CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS local_day
FROM (SELECT DISTINCT * FROM rides) JOIN (SELECT DISTINCT * FROM ride_details) USING (ride_id)
