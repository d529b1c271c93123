-- Genotypes come from the line that each record was loaded from.
, placed AS (
  SELECT source_file, sample, min(gt_pos) AS gt_pos FROM header_samples GROUP BY ALL
),
record_lines AS (
  SELECT var_dbID, pid, source_file, genotypes FROM typed_records
  QUALIFY row_number() OVER (PARTITION BY var_dbID ORDER BY manifest_line, line_no) = 1
),
calls AS (
  SELECT t.var_dbID, p.sample, TRY_CAST(t.genotypes[p.gt_pos + 1] AS DOUBLE) AS GT, s.affected
  FROM record_lines t
  JOIN variant_file_headers h ON h.source_file = t.source_file AND len(h.genotype_columns) = len(t.genotypes)
  JOIN placed p ON p.source_file = t.source_file
  LEFT JOIN samples s ON s.pid = t.pid AND s.sample_id = p.sample
),
counts AS (
  SELECT v.var_dbID, v.pid, v.gene, v.var_uniqueID, v.het_aff, v.hom_aff, v.het_unaff, v.hom_unaff,
    count(c.sample) AS n_genotyped,
    count(*) FILTER (WHERE c.GT = 1 AND c.affected = 2) AS het_aff_gt,
    count(*) FILTER (WHERE c.GT = 2 AND c.affected = 2) AS hom_aff_gt,
    count(*) FILTER (WHERE c.GT = 1 AND c.affected = 1) AS het_unaff_gt,
    count(*) FILTER (WHERE c.GT = 2 AND c.affected = 1) AS hom_unaff_gt
  FROM vars_wide v LEFT JOIN calls c ON c.var_dbID = v.var_dbID
  GROUP BY v.var_dbID, v.pid, v.gene, v.var_uniqueID, v.het_aff, v.hom_aff, v.het_unaff, v.hom_unaff
)
SELECT *, het_aff IS NOT DISTINCT FROM het_aff_gt AND hom_aff IS NOT DISTINCT FROM hom_aff_gt
  AND het_unaff IS NOT DISTINCT FROM het_unaff_gt AND hom_unaff IS NOT DISTINCT FROM hom_unaff_gt AS agrees
FROM counts
