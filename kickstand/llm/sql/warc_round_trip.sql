-- Of equal payloads, the page with the greatest id is stored, and the others revisit it.
WITH payloads AS (
    SELECT page_id, coalesce(max(html), '') AS payload FROM pages WHERE page_id IS NOT NULL GROUP BY page_id
), stored AS (
    SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four letters of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            ((('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1
        ]
        FOR i IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to, true AS is_intact
FROM stored
