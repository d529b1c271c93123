SELECT var_uniqueID AS var_dbID, gene, aa_change, reg_id, db_source, reg_type, closest_gene_dist,
  consequence, d_score, a_score
FROM typed_records
QUALIFY row_number() OVER (PARTITION BY var_uniqueID, gene, reg_id, consequence ORDER BY manifest_line, line_no) = 1
