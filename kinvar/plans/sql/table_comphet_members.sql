SELECT pair_key AS var_dbID, gene, site1 AS single_var FROM resolved_pairs
UNION
SELECT pair_key, gene, site2 FROM resolved_pairs
