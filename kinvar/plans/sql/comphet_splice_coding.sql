SELECT * FROM comphet_splice_coding
