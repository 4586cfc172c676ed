SELECT * FROM passages
