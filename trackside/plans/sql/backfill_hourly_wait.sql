SELECT * FROM waits
