WITH RECURSIVE edges AS (
    SELECT 'vendor ' || vendor_code AS a, 'company ' || company AS b FROM orgs
    UNION SELECT 'vendor ' || vendor_code, 'inn ' || inn FROM $documented_vendors WHERE inn <> ''
    UNION SELECT 'company ' || company, 'chat ' || chat_id FROM chat_directory
), links AS (
    SELECT unnest([a, b]) AS source, unnest([b, a]) AS target FROM edges WHERE a IS NOT NULL AND b IS NOT NULL
), reached AS (
    SELECT vendor_code, 'vendor ' || vendor_code AS node FROM orgs
    UNION
    SELECT vendor_code, target FROM reached JOIN links ON source = node
)
SELECT r.vendor_code, min(o.vendor_code) AS group_id, count(*) AS group_size
FROM reached AS r JOIN orgs AS o ON node = 'vendor ' || o.vendor_code
GROUP BY ALL
