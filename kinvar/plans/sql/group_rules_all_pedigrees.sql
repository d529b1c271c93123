SELECT DISTINCT r.pid, r.gene, r.gado_perc, r.chr, r.start, r.ref, r.alt, r.var_type, r.consequence, r.aa_change, r.max_pop_af, r.cohort_af, r.cohort_het, r.cohort_hom, r.SpliceAI_SNP_SpliceAI_max, r.SpliceAI_INDEL_SpliceAI_max, r.CADD_PhredScore, r.ReMM_score, r.LinSight, r.hom_aff, r.tot_aff, r.n_all
FROM rare_annotated r
WHERE r.het_aff = r.tot_aff AND r.het_unaff = 0
  AND (
    (r.consequence IN ('enhancer_variant', 'silencer_variant', 'insulator_variant', 'bivalent_variant') AND r.ReMM_score >= 0.8)
    OR r.LinSight >= 0.5
    OR r.var_type IN ('DEL', 'DUP', 'INS', 'INV')
    OR (r.consequence IN ('synonymous_variant', 'intron_variant', 'splice_region_variant') AND r.SpliceAI_SNP_SpliceAI_max >= 0.5)
    OR r.SpliceAI_INDEL_SpliceAI_max >= 0.5
    OR (r.consequence = 'missense_variant' AND r.CADD_PhredScore >= 20)
    OR r.consequence IN ('frameshift_variant', 'splice_acceptor_variant', 'splice_donor_variant', 'stop_gained', 'start_lost', 'stop_lost'))
