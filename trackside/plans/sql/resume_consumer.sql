SELECT * FROM message_waits
