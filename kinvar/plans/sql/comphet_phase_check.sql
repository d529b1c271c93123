, record_lines AS (
  SELECT var_dbID, source_file, genotypes FROM typed_records
  QUALIFY row_number() OVER (PARTITION BY var_dbID ORDER BY manifest_line, line_no) = 1
),
calls AS (
  SELECT t.var_dbID, p.sample, TRY_CAST(t.genotypes[p.gt_pos + 1] AS BIGINT) AS GT
  FROM record_lines t
  JOIN variant_file_headers h ON h.source_file = t.source_file AND len(h.genotype_columns) = len(t.genotypes)
  JOIN header_samples p ON p.source_file = t.source_file
),
phase AS (
  SELECT c.var_dbID, c.pid, c.gene, s.sample_id,
    (SELECT max(CASE WHEN g.GT >= 0 THEN g.GT END) FROM calls g WHERE g.sample = s.sample_id AND g.var_dbID = a.var_dbID) AS child_gt1,
    (SELECT max(CASE WHEN g.GT >= 0 THEN g.GT END) FROM calls g WHERE g.sample = s.sample_id AND g.var_dbID = b.var_dbID) AS child_gt2,
    (SELECT max(CASE WHEN g.GT >= 0 THEN g.GT END) FROM calls g WHERE g.sample = s.father_id AND g.var_dbID = a.var_dbID) AS father_gt1,
    (SELECT max(CASE WHEN g.GT >= 0 THEN g.GT END) FROM calls g WHERE g.sample = s.father_id AND g.var_dbID = b.var_dbID) AS father_gt2,
    (SELECT max(CASE WHEN g.GT >= 0 THEN g.GT END) FROM calls g WHERE g.sample = s.mother_id AND g.var_dbID = a.var_dbID) AS mother_gt1,
    (SELECT max(CASE WHEN g.GT >= 0 THEN g.GT END) FROM calls g WHERE g.sample = s.mother_id AND g.var_dbID = b.var_dbID) AS mother_gt2
  FROM comphet_rare c
  JOIN vars_wide a ON a.var_dbID = c.v1
  JOIN vars_wide b ON b.var_dbID = c.v2
  JOIN samples s ON s.pid = c.pid AND s.affected = 2 AND s.father_id <> '0' AND s.mother_id <> '0'
  WHERE c.v1 <> c.v2
)
SELECT var_dbID, pid, gene, sample_id, child_gt1, child_gt2, father_gt1, father_gt2, mother_gt1, mother_gt2,
  CASE WHEN child_gt1 + child_gt2 + father_gt1 + father_gt2 + mother_gt1 + mother_gt2 IS NOT NULL THEN
    child_gt1 >= 1 AND child_gt2 >= 1 AND (
      (father_gt1 >= 1 AND father_gt2 = 0 AND mother_gt2 >= 1 AND mother_gt1 = 0)
      OR (father_gt2 >= 1 AND father_gt1 = 0 AND mother_gt1 >= 1 AND mother_gt2 = 0))
  END AS in_trans
FROM phase
