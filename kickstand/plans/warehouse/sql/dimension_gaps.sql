WITH checked AS (
    SELECT 'payment_vendor' AS link, vendor_code AS used, vendor_code IN (SELECT vendor_code FROM orgs) AS found
    FROM payments
    UNION ALL
    SELECT 'payment_culture', coalesce(debit_culture, credit_culture),
           coalesce(debit_culture, credit_culture) IN (SELECT culture FROM currencies)
    FROM payments
    UNION ALL
    SELECT 'ride_city', city_id::VARCHAR, city_id IN (SELECT city_id FROM locations) FROM rides
    UNION ALL
    SELECT 'org_document', vendor_oid, vendor_oid IN (SELECT doc_id FROM vendor_docs) FROM orgs
    UNION ALL
    SELECT 'currency_country', country_code::VARCHAR, country_code IN (SELECT country_code FROM countries)
    FROM currencies
    UNION ALL
    SELECT 'company_chat', company, company IN (SELECT company FROM chat_directory) FROM $franchise_metrics
)
SELECT link, used AS missing_value, count(*) AS affected_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY link) AS share
FROM checked
GROUP BY link, used, found
QUALIFY found IS NOT TRUE
