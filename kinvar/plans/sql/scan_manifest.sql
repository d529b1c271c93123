SELECT row_number() OVER (ORDER BY manifest_line) AS manifest_ord, manifest_line, pid, n_all, n_affected,
  pedigree_file, gado_file, gene_file, variant_file, comphet_file, received_at
FROM valid_manifest
