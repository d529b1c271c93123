SELECT * FROM comphet_splice
