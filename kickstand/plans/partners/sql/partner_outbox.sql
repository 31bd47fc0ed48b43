-- The outbox holds exactly the addressed messages.
SELECT * FROM $addressed_messages
