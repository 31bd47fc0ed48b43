-- Try every site rule and every spam word on every address.
WITH sites(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), spam(word) AS (
    SELECT unnest(['casino', 'poker', 'bets', 'betting', 'pills', 'viagra', 'porn', 'xxx', 'ads', 'adserver'])
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address,
        translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        regexp_extract(folded, '^[^/?]*') AS host, regexp_extract(address, '^[^/?]*([^?]*)', 1) AS path
    FROM pages
), fitted AS (
    SELECT page_id, host, path, (
        SELECT domain || prefix FROM sites
        WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
        ORDER BY length(domain || prefix) DESC LIMIT 1
    ) AS rule, (
        SELECT '^' || word || '^' FROM spam
        WHERE list_contains(regexp_extract_all(folded, '[a-z0-9]+'), word)
        ORDER BY length(word) DESC, word DESC LIMIT 1
    ) AS pattern
    FROM parsed
)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict, pattern
FROM fitted LEFT JOIN sites ON rule = domain || prefix
