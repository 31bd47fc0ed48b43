WITH days AS (SELECT city_id, local_day, city, count(*) AS rides FROM $rides_in_known_cities GROUP BY ALL)
SELECT d.*,
       count(DISTINCT r.account_id) FILTER (r.local_day = d.local_day) AS riders_1d,
       count(DISTINCT r.account_id) FILTER (r.local_day > d.local_day - 7) AS riders_7d,
       count(DISTINCT r.account_id) AS riders_30d
FROM days AS d
JOIN $rides_in_known_cities AS r ON r.city_id = d.city_id AND r.local_day BETWEEN d.local_day - 29 AND d.local_day
GROUP BY ALL
