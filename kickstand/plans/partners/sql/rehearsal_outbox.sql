SELECT dt, company, seq, vendor_code, chat_id_test AS chat_id, message
FROM $numbered_messages JOIN $resolved_recipients USING (company)
