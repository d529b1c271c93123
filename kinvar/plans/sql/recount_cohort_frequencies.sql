, first_lines AS (
  SELECT * FROM valid_manifest QUALIFY row_number() OVER (PARTITION BY pid ORDER BY manifest_line) = 1
),
persons AS (
  SELECT f.pid, h.source_file, h.sample, min(h.gt_pos) AS gt_pos
  FROM first_lines f JOIN header_samples h ON h.source_file = f.variant_file GROUP BY ALL
),
site_lines AS (
  SELECT f.pid, v.chr || '_' || v.start || '_' || v.ref || '_' || v.alt AS site, v.line_no, v.genotypes,
    w.genotype_columns IS NOT NULL AND len(w.genotype_columns) = len(v.genotypes) AS wide
  FROM first_lines f JOIN var_complete v ON v.source_file = f.variant_file
  LEFT JOIN variant_file_headers w ON w.source_file = v.source_file
),
first_wide AS (
  SELECT * FROM site_lines WHERE wide QUALIFY row_number() OVER (PARTITION BY pid, site ORDER BY line_no) = 1
),
calls AS (
  SELECT s.site, try_cast(l.genotypes[p.gt_pos + 1] AS DOUBLE) AS gt
  FROM (SELECT DISTINCT pid, site FROM site_lines) s LEFT JOIN persons p ON p.pid = s.pid
  LEFT JOIN first_wide l ON l.pid = s.pid AND l.site = s.site
  WHERE p.sample IS NOT NULL
),
counts AS (
  SELECT s.site, count(*) FILTER (WHERE gt = 1) AS n_het, count(*) FILTER (WHERE gt = 2) AS n_hom,
    count(*) FILTER (WHERE c.site IS NOT NULL AND (gt IS NULL OR gt NOT IN (0, 1, 2))) AS n_missing
  FROM (SELECT DISTINCT site FROM site_lines) s LEFT JOIN calls c ON c.site = s.site GROUP BY s.site
),
stated AS (
  SELECT var_uniqueID, cohort_af FROM typed_records
  QUALIFY row_number() OVER (PARTITION BY var_uniqueID ORDER BY manifest_line, line_no) = 1
)
SELECT c.site AS var_uniqueID, n_het, n_hom, n_missing,
  (n_het + 2 * n_hom) / nullif(2 * ((SELECT count(*) FROM persons) - n_missing), 0) AS af, s.cohort_af AS stored_af
FROM counts c JOIN stated s ON s.var_uniqueID = c.site
