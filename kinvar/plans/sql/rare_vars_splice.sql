SELECT DISTINCT r.pid, r.gene, r.gado_perc, r.chr, r.start, r.ref, r.alt, r.consequence, r.aa_change, r.max_pop_af, r.cohort_af, r.cohort_het, r.cohort_hom, r.SpliceAI_SNP_SpliceAI_max, r.SpliceAI_INDEL_SpliceAI_max, r.CADD_PhredScore, r.hom_aff, r.het_aff, r.het_unaff, r.tot_aff, r.n_all
FROM rare_annotated r
WHERE r.consequence NOT IN ('enhancer_variant', 'silencer_variant', 'insulator_variant', 'bivalent_variant') AND (r.SpliceAI_SNP_SpliceAI_max >= 0.6 OR r.SpliceAI_INDEL_SpliceAI_max >= 0.6) AND r.sup_rec = r.tot_aff AND r.hom_unaff = 0
