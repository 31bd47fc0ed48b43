WITH parsed AS (
    SELECT doc_id, CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS object
    FROM vendor_docs
)
SELECT doc_id AS vendor_oid,
       json_extract_string(object, '/ReceiptSystem/Inn') AS inn,
       CASE WHEN object IS NULL THEN 'invalid' WHEN inn <> '' THEN 'ok' ELSE 'missing' END AS status
FROM parsed
