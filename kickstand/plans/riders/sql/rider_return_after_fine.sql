SELECT c.payment_id, c.account_id, c.debit,
       count(*) FILTER (r.created_utc >= c.created_utc - INTERVAL 14 DAY AND r.created_utc < c.created_utc)
           AS rides_before,
       count(*) FILTER (r.created_utc > c.created_utc AND r.created_utc <= c.created_utc + INTERVAL 14 DAY)
           AS rides_after,
       min(r.created_utc) FILTER (r.created_utc > c.created_utc) AS next_ride_utc
FROM $charged_fines AS c LEFT JOIN (SELECT DISTINCT * FROM rides) AS r USING (account_id)
WHERE c.account_id IS NOT NULL
GROUP BY ALL
