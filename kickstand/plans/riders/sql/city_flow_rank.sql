-- The walk is followed for 200 steps, after which what remains is below 1e-14.
WITH RECURSIVE trips AS (
    SELECT lag(city_id) OVER (PARTITION BY account_id ORDER BY created_utc, ride_id) AS source, city_id AS target
    FROM $rides_in_known_cities
    WHERE account_id IS NOT NULL
), moves AS (
    SELECT source, target, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
    FROM trips WHERE source <> target GROUP BY source, target
), walk AS (
    SELECT 0 AS step, city_id, 1::DOUBLE AS visits FROM locations
    UNION ALL
    SELECT step + 1, target, sum(0.85 * chance * visits)
    FROM walk JOIN moves ON source = city_id WHERE step < 200 GROUP BY step, target
)
SELECT l.city_id, l.city,
       (SELECT coalesce(sum(n), 0) FROM moves WHERE target = l.city_id)::BIGINT AS moves_in,
       (SELECT coalesce(sum(n), 0) FROM moves WHERE source = l.city_id)::BIGINT AS moves_out,
       (SELECT sum(visits) FROM walk WHERE walk.city_id = l.city_id) / (SELECT sum(visits) FROM walk) AS score
FROM locations AS l
