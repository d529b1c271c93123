SELECT DISTINCT r.pid, r.gene, r.gado_perc, r.chr, r.start, r.ref, r.alt, r.consequence, r.aa_change, r.max_pop_af, r.cohort_af, r.cohort_het, r.cohort_hom, r.SpliceAI_SNP_SpliceAI_max, r.SpliceAI_INDEL_SpliceAI_max, r.CADD_PhredScore, r.ReMM_score, r.sup_dnm, r.het_aff, r.tot_aff, r.n_all
FROM rare_annotated r
WHERE r.gene IN ('AP2S1', 'ARF1', 'ARHGAP35', 'ATP6V0A1', 'DDX23', 'DSP', 'FBXW7', 'GIGYF1', 'GNB2', 'H3F3A', 'HNRNPD', 'KCNK3', 'MFN2', 'MIB1', 'MMGT1', 'MSL2', 'PRKAR1B', 'PRPF8', 'PSMC5', 'RAB14', 'SATB1', 'SPEN', 'SRRM2', 'TCF7L2', 'TFE3', 'U2AF2', 'UPF1', 'ZFHX4')
  AND (r.sup_dnm = r.tot_aff OR (r.het_aff = r.tot_aff AND r.tot_aff = 1)) AND r.het_unaff = 0 AND r.hom_unaff = 0 AND r.n_all >= 3 AND r.cohort_het <= 5
