SELECT payment_id::VARCHAR AS payment_id, account_id::VARCHAR AS account_id, vendor_code FROM payments
