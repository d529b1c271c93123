SELECT * FROM resolved_pairs
