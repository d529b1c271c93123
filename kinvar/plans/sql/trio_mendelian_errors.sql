, first_lines AS (
  SELECT * FROM valid_manifest QUALIFY row_number() OVER (PARTITION BY pid ORDER BY manifest_line) = 1
),
people AS (
  SELECT f.pid, p.sample_id, p.father_id, p.mother_id
  FROM first_lines f JOIN ped_complete p ON p.source_file = f.pedigree_file
  QUALIFY row_number() OVER (PARTITION BY f.pid, p.sample_id ORDER BY p.line_no) = 1
),
children AS (
  SELECT c.pid, c.sample_id AS child_id, c.father_id, c.mother_id FROM people c
  JOIN people f ON f.pid = c.pid AND f.sample_id = c.father_id
  JOIN people m ON m.pid = c.pid AND m.sample_id = c.mother_id
),
lines AS (
  SELECT f.pid, v.source_file, v.genotypes
  FROM first_lines f JOIN var_complete v ON v.source_file = f.variant_file
  JOIN variant_file_headers w ON w.source_file = v.source_file AND len(w.genotype_columns) = len(v.genotypes)
  WHERE regexp_full_match(v.chr, 'chr([1-9]|1[0-9]|2[0-2])')
  QUALIFY row_number() OVER (PARTITION BY f.pid, v.chr, v.start, v.ref, v.alt ORDER BY v.line_no) = 1
),
calls AS (
  SELECT c.pid, c.child_id, l.genotypes[k.gt_pos + 1] AS child,
    least(l.genotypes[f.gt_pos + 1], l.genotypes[m.gt_pos + 1]) || greatest(l.genotypes[f.gt_pos + 1], l.genotypes[m.gt_pos + 1]) AS parents
  FROM children c JOIN lines l ON l.pid = c.pid
  JOIN header_samples k ON k.source_file = l.source_file AND k.sample = c.child_id
  JOIN header_samples f ON f.source_file = l.source_file AND f.sample = c.father_id
  JOIN header_samples m ON m.source_file = l.source_file AND m.sample = c.mother_id
  WHERE l.genotypes[k.gt_pos + 1] IN ('0', '1', '2') AND l.genotypes[f.gt_pos + 1] IN ('0', '1', '2')
    AND l.genotypes[m.gt_pos + 1] IN ('0', '1', '2')
),
counts AS (
  SELECT pid, child_id, count(*) AS n_sites, count(*) FILTER (WHERE
    child || parents IN ('002', '012', '022', '100', '122', '200', '201', '202')) AS n_errors
  FROM calls GROUP BY ALL
)
SELECT c.pid, c.child_id, c.father_id, c.mother_id, coalesce(n.n_sites, 0) AS n_sites, coalesce(n.n_errors, 0) AS n_errors,
  n.n_errors / n.n_sites AS error_rate
FROM children c LEFT JOIN counts n ON n.pid = c.pid AND n.child_id = c.child_id
