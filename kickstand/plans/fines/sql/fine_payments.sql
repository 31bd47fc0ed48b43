SELECT * FROM payments WHERE comment_text LIKE '%штраф%'
