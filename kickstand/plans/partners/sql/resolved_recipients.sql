SELECT company, row_no, chat_id, chat_id_test, count(*) OVER (PARTITION BY company) AS enabled_rows
FROM chat_directory
WHERE in_bot = 1 AND company IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY company)
