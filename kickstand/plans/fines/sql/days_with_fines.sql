WITH dated AS (
    SELECT CAST(created_utc + INTERVAL 3 HOUR AS DATE) AS local_day, comment_text FROM payments
), calendar AS (
    SELECT unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day FROM dated
)
SELECT local_day, count(*) FILTER (comment_text LIKE '%штраф%') AS fine_rows, fine_rows > 0 AS has_fines
FROM calendar LEFT JOIN dated USING (local_day)
GROUP BY local_day
