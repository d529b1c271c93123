SELECT pedigree, count(*) AS n_lines, min(manifest_line) AS first_line,
  count(DISTINCT coalesce(n_all_samples, '<null>')) > 1 OR count(DISTINCT coalesce(n_affected_samples, '<null>')) > 1 AS counts_differ,
  count(DISTINCT coalesce(pedigree_file, '<null>')) > 1 OR count(DISTINCT coalesce(gado_file, '<null>')) > 1
   OR count(DISTINCT coalesce(gene_file, '<null>')) > 1 OR count(DISTINCT coalesce(variant_file, '<null>')) > 1
   OR count(DISTINCT coalesce(comphet_file, '<null>')) > 1 AS files_differ
FROM pedigree_manifest GROUP BY pedigree HAVING count(*) >= 2
