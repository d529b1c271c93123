SELECT pid, var_dbID, sup_rec, sup_dom, sup_dnm, num_hq_calls, hom_aff, hom_unaff, het_aff, het_unaff, comphet_aff FROM (
  SELECT pid, var_uniqueID AS var_dbID, sup_rec, sup_dom, sup_dnm, num_hq_calls, hom_aff, hom_unaff, het_aff, het_unaff, CAST(0 AS BIGINT) AS comphet_aff, manifest_line, 0 AS part, line_no
  FROM typed_records
  UNION ALL
  SELECT pid, pair_key, CAST(0 AS BIGINT) AS sup_rec, CAST(0 AS BIGINT) AS sup_dom, CAST(0 AS BIGINT) AS sup_dnm, CAST(0 AS BIGINT) AS num_hq_calls, CAST(0 AS BIGINT) AS hom_aff, CAST(0 AS BIGINT) AS hom_unaff, CAST(0 AS BIGINT) AS het_aff, CAST(0 AS BIGINT) AS het_unaff, num_aff, manifest_line, 1, line_no FROM resolved_pairs)
QUALIFY row_number() OVER (PARTITION BY pid, var_dbID ORDER BY manifest_line, part, line_no) = 1
