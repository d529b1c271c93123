SELECT var_dbID, var_uniqueID, pid, tot_aff, "rec_id", "var_id", "gene", "aa_change", "reg_id", "db_source", "reg_type", "closest_gene_dist", "consequence", "d_score", "a_score", "sup_rec", "sup_dom", "sup_dnm", "sup_comphet_mum", "sup_comphet_dad", "num_hq_calls", "hom_aff", "hom_unaff", "het_aff", "het_unaff"
FROM vars_wide
