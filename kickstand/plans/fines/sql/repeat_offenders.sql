WITH counted AS (
    SELECT c.account_id, c.payment_id, c.created_utc, c.vendor_code, c.debit, count(*) AS recent
    FROM $charged_fines AS c
    JOIN $charged_fines AS e
        ON e.account_id = c.account_id
        AND e.created_utc <= c.created_utc AND e.created_utc > c.created_utc - INTERVAL 30 DAY
    GROUP BY ALL
)
SELECT account_id, max(recent) AS peak_count, min(created_utc) FILTER (recent >= 3) AS flagged_utc,
       count(*) AS charges, sum(debit)::DECIMAL(28, 2) AS fine, count(DISTINCT vendor_code) AS vendors
FROM counted
GROUP BY account_id
HAVING peak_count >= 3
