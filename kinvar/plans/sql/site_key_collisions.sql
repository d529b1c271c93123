SELECT var_uniqueID, count(*) AS n_records,
  count(DISTINCT coalesce(CAST("end" AS VARCHAR), '<null>') || '|' || coalesce(var_type, '<null>')) AS n_variants,
  count(DISTINCT pid) AS n_pedigrees
FROM vars_wide GROUP BY var_uniqueID
HAVING count(DISTINCT coalesce(CAST("end" AS VARCHAR), '<null>') || '|' || coalesce(var_type, '<null>')) > 1
