SELECT DISTINCT *, CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS local_day FROM rides JOIN locations USING (city_id)
