WITH screened AS (
    SELECT f.*, o.vendor_oid,
           CASE WHEN NOT is_fine THEN 'letter_case'
                WHEN o.vendor_code IS NULL THEN 'unknown_vendor'
                WHEN f.account_id IS NULL THEN 'no_account'
                WHEN NOT EXISTS (
                    SELECT 1 FROM rides AS r JOIN locations USING (city_id)
                    WHERE r.account_id = f.account_id AND r.created_utc < f.created_utc
                ) THEN 'no_earlier_ride'
           END AS dropped_for
    FROM $distinct_payments AS f
    LEFT JOIN orgs AS o ON o.vendor_code = f.vendor_code
    WHERE is_fine_in_any_case
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY account_id, local_day, dropped_for ORDER BY created_utc DESC, payment_id DESC
           ) AS recency
    FROM screened
)
SELECT local_day,
       CASE WHEN dropped_for IS NOT NULL THEN dropped_for
            WHEN recency > 1 THEN 'later_fine'
            WHEN doc_id IS NULL THEN 'no_document'
            ELSE 'reported'
       END AS outcome,
       count(*) AS payments, sum(debit)::DECIMAL(28, 2) AS debit
FROM ranked
LEFT JOIN vendor_docs ON doc_id = vendor_oid
GROUP BY ALL
