SELECT DISTINCT r.pid, r.gene, r.gado_perc, r.chr, r.start, r."end", r.ref, r.alt, r.consequence, r.max_pop_af, r.cohort_af, r.cohort_het, r.cohort_hom, r.hom_aff, r.het_aff, r.het_unaff, r.tot_aff, r.n_all
FROM rare_annotated r
WHERE r.var_type IN ('DEL', 'DUP', 'INS', 'INV', 'DEL:MEI') AND r.consequence = 'exonic_sv' AND r.sup_rec = r.tot_aff AND r.hom_unaff = 0
