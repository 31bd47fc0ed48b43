-- The payments whose tidied comment mentions a fine.
SELECT *,
       trim(regexp_replace(regexp_replace(lower(comment_text), '[0-9]', '', 'g'), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')
           AS wording
FROM $distinct_payments
WHERE contains(wording, 'штраф')
