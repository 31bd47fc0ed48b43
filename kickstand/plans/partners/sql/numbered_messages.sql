SELECT dt, company,
       row_number() OVER (PARTITION BY dt, company ORDER BY vendor_code = '0', vendor_code)::INTEGER AS seq,
       vendor_code, message
FROM $partner_messages
