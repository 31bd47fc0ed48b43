WITH calendar AS (
    SELECT strftime(unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY)), '%Y-%m-%d') AS "Date"
    FROM $distinct_payments
)
SELECT "Date", CASE WHEN count(Fine) > 0 THEN 'added' ELSE 'empty' END AS status,
       count(Fine) AS rows_added, coalesce(sum(Fine), 0)::DECIMAL(28, 2) AS fine_added
FROM calendar LEFT JOIN $fine_report USING ("Date")
GROUP BY "Date"
