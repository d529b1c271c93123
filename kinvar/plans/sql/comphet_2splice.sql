SELECT * FROM comphet_rare WHERE num_aff = tot_aff
  AND v1 IN (SELECT var_dbID FROM splice_members) AND v2 IN (SELECT var_dbID FROM splice_members)
