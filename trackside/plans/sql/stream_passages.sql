SELECT * FROM message_passages
