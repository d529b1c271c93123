SELECT t.manifest_line, t.pid, t.source_file, t.line_no, t.var_uniqueID, h.sample AS sampleID,
  CASE WHEN regexp_full_match(t.genotypes[h.gt_pos + 1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(t.genotypes[h.gt_pos + 1] AS DOUBLE) = floor(CAST(t.genotypes[h.gt_pos + 1] AS DOUBLE)) THEN CAST(CAST(t.genotypes[h.gt_pos + 1] AS DOUBLE) AS BIGINT) END AS GT,
  CASE WHEN regexp_full_match(t.genotypes[h.gq_pos + 1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(t.genotypes[h.gq_pos + 1] AS DOUBLE) = floor(CAST(t.genotypes[h.gq_pos + 1] AS DOUBLE)) THEN CAST(CAST(t.genotypes[h.gq_pos + 1] AS DOUBLE) AS BIGINT) END AS GQ
FROM typed_records t JOIN header_samples h ON h.source_file = t.source_file
