, manifest_files AS (
  SELECT manifest_line, pid, 'ped' AS file_kind, pedigree_file AS f FROM valid_manifest
  UNION ALL SELECT manifest_line, pid, 'gado', gado_file FROM valid_manifest
  UNION ALL SELECT manifest_line, pid, 'genes', gene_file FROM valid_manifest
  UNION ALL SELECT manifest_line, pid, 'vars', variant_file FROM valid_manifest
  UNION ALL SELECT manifest_line, pid, 'comphet', comphet_file FROM valid_manifest)
SELECT manifest_line, pid, file_kind, CASE file_kind
  WHEN 'ped' THEN (SELECT count(*) FROM ped_lines l WHERE l.source_file = f AND NOT starts_with(l.pid, '#'))
  WHEN 'gado' THEN (SELECT count(*) FROM gado_lines l WHERE l.source_file = f AND NOT starts_with(l.probe_id, '#'))
  WHEN 'genes' THEN (SELECT count(*) FROM gene_lines l WHERE l.source_file = f AND NOT starts_with(l.gene_id, '#'))
  WHEN 'vars' THEN (SELECT count(*) FROM variant_lines l WHERE l.source_file = f AND NOT starts_with(l.rec_id, '#'))
  ELSE (SELECT count(*) FROM comphet_lines l WHERE l.source_file = f AND NOT starts_with(l.rec_id, '#')) END AS n_lines
FROM manifest_files
