SELECT local_day, vendor_code, count(*) AS transactions, count(DISTINCT account_id) AS users
FROM $distinct_fines
GROUP BY ALL
