SELECT var_dbID, var_uniqueID, pid, tot_aff, rec_id, var_id, gene, chr, start, "end", ref, alt, var_type, aa_change, known_ids, max_pop_af, cohort_af, cohort_calls, cohort_het, cohort_hom, reg_id, db_source, reg_type, closest_gene_dist, consequence, d_score, a_score, sup_rec, sup_dom, sup_dnm, sup_comphet_mum, sup_comphet_dad, num_hq_calls, hom_aff, hom_unaff, het_aff, het_unaff, CADD_PhredScore, SpliceAI_SNP_SpliceAI_max, SpliceAI_INDEL_SpliceAI_max, ReMM_score, LinSight
FROM rare_vars
