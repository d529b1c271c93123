SELECT m.manifest_line, m.pid, m.variant_file, h.source_file IS NOT NULL AS has_header,
  CAST(coalesce(len(list_filter(h.genotype_columns, lambda x: starts_with(x, 'GT_'))), 0) AS BIGINT) AS n_gt,
  CAST(coalesce(len(list_filter(h.genotype_columns, lambda x: starts_with(x, 'GQ_'))), 0) AS BIGINT) AS n_gq,
  CASE WHEN h.source_file IS NULL THEN false
    ELSE len(list_filter(h.genotype_columns, lambda x: starts_with(x, 'GT_'))) = len(list_filter(h.genotype_columns, lambda x: starts_with(x, 'GQ_')))
      AND NOT EXISTS (SELECT 1 FROM header_samples hs WHERE hs.source_file = h.source_file AND NOT hs.name_match) END AS pairs_match,
  CASE WHEN h.source_file IS NULL THEN 0 ELSE (SELECT count(DISTINCT hs.sample) FROM header_samples hs
    WHERE hs.source_file = m.variant_file AND hs.sample NOT IN (SELECT p.sample_id FROM ped_complete p WHERE p.source_file = m.pedigree_file)) END AS missing_in_ped,
  CASE WHEN h.source_file IS NULL THEN 0 ELSE (SELECT count(DISTINCT p.sample_id) FROM ped_complete p
    WHERE p.source_file = m.pedigree_file AND p.sample_id NOT IN (SELECT hs.sample FROM header_samples hs WHERE hs.source_file = m.variant_file)) END AS missing_in_header
FROM valid_manifest m LEFT JOIN variant_file_headers h ON h.source_file = m.variant_file
