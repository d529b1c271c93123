SELECT * FROM comphet
