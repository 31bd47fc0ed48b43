SELECT * FROM $partner_outbox WHERE dt = DATE '2024-11-14'
UNION ALL
SELECT * FROM $rehearsal_outbox WHERE dt = DATE '2024-11-15'
