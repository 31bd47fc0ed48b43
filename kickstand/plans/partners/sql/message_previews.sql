SELECT dt, company, vendor_code,
       replace(chr(10) || '<b>' || vendor_code || body || company || chr(10), '_', ' ') AS message
FROM $message_bodies
