SELECT company, chat_id FROM $resolved_recipients
