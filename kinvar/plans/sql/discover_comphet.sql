, people AS (
  SELECT f.pid, p.sample_id, p.father_id, p.mother_id, p.affected
  FROM (SELECT * FROM valid_manifest QUALIFY row_number() OVER (PARTITION BY pid ORDER BY manifest_line) = 1) f
  JOIN ped_complete p ON p.source_file = f.pedigree_file
  QUALIFY row_number() OVER (PARTITION BY f.pid, p.sample_id ORDER BY p.line_no) = 1
),
records AS (
  SELECT * FROM typed_records
  QUALIFY row_number() OVER (PARTITION BY var_dbID ORDER BY manifest_line, line_no) = 1
),
calls AS (
  SELECT r.pid, r.gene, r.var_dbID, h.sample, r.genotypes[h.gt_pos + 1] AS gt
  FROM records r JOIN header_samples h ON h.source_file = r.source_file
  JOIN variant_file_headers w ON w.source_file = r.source_file AND len(w.genotype_columns) = len(r.genotypes)
  WHERE r.max_pop_af < 0.01 AND r.cohort_af < 0.05
),
carriers AS (
  SELECT c.pid, c.gene, c.var_dbID, c.sample AS child, f.gt IN ('1', '2') AS paternal
  FROM people p
  JOIN calls c ON c.pid = p.pid AND c.sample = p.sample_id AND c.gt = '1'
  JOIN calls f ON f.pid = p.pid AND f.sample = p.father_id AND f.var_dbID = c.var_dbID
  JOIN calls m ON m.pid = p.pid AND m.sample = p.mother_id AND m.var_dbID = c.var_dbID
  WHERE p.affected = '2'
    AND p.father_id IN (SELECT q.sample_id FROM people q WHERE q.pid = p.pid)
    AND p.mother_id IN (SELECT q.sample_id FROM people q WHERE q.pid = p.pid)
    AND (f.gt IN ('1', '2') AND m.gt = '0' OR f.gt = '0' AND m.gt IN ('1', '2'))
)
SELECT a.pid, a.gene, a.var_dbID AS v1, b.var_dbID AS v2, count(*) AS num_aff
FROM carriers a JOIN carriers b ON b.pid = a.pid AND b.gene = a.gene AND b.child = a.child
  AND b.var_dbID > a.var_dbID AND b.paternal <> a.paternal
GROUP BY ALL
