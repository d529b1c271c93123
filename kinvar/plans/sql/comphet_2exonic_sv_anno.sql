SELECT c.pid, c.gene, h.gado_perc, c.var_dbID, v.chr, v.start, v."end", v.ref, v.alt, v.consequence, v.aa_change, v.max_pop_af, v.cohort_af, v.cohort_het, v.cohort_hom, c.num_aff, c.tot_aff
FROM comphet_2exonic_sv c
JOIN vars_wide v ON v.var_dbID = c.v1 OR v.var_dbID = c.v2
JOIN genes_hpo h ON h.pid = c.pid AND h.gene = c.gene
