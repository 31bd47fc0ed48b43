SELECT dt, company, seq, vendor_code, chat_id, message FROM $numbered_messages JOIN $live_chats USING (company)
