SELECT row_no, company, chat_id FROM chat_directory WHERE in_bot = 1 AND company IS NOT NULL
