SELECT * FROM comphet_rare
