SELECT DISTINCT var_dbID, pid, gene, member_key, num_aff, tot_aff FROM (
  SELECT var_dbID, pid, gene, v1 AS member_key, num_aff, tot_aff FROM comphet
  UNION ALL SELECT var_dbID, pid, gene, v2, num_aff, tot_aff FROM comphet)
