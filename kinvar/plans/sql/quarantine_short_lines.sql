SELECT 'ped' AS file_kind, source_file, line_no, CAST("pid" IS NOT NULL AS BIGINT) + CAST("sample_id" IS NOT NULL AS BIGINT) + CAST("father_id" IS NOT NULL AS BIGINT) + CAST("mother_id" IS NOT NULL AS BIGINT) + CAST("sex" IS NOT NULL AS BIGINT) + CAST("affected" IS NOT NULL AS BIGINT) AS n_present
FROM ped_lines WHERE NOT coalesce(starts_with(pid, '#'), false) AND (CAST("pid" IS NOT NULL AS BIGINT) + CAST("sample_id" IS NOT NULL AS BIGINT) + CAST("father_id" IS NOT NULL AS BIGINT) + CAST("mother_id" IS NOT NULL AS BIGINT) + CAST("sex" IS NOT NULL AS BIGINT) + CAST("affected" IS NOT NULL AS BIGINT)) < 6
UNION ALL
SELECT 'gado' AS file_kind, source_file, line_no, CAST("probe_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("rank" IS NOT NULL AS BIGINT) + CAST("zscore" IS NOT NULL AS BIGINT) AS n_present
FROM gado_lines WHERE NOT coalesce(starts_with(probe_id, '#'), false) AND (CAST("probe_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("rank" IS NOT NULL AS BIGINT) + CAST("zscore" IS NOT NULL AS BIGINT)) < 4
UNION ALL
SELECT 'genes' AS file_kind, source_file, line_no, CAST("gene_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("gado_zscore" IS NOT NULL AS BIGINT) + CAST("exomiser_gene_pheno_score" IS NOT NULL AS BIGINT) + CAST("hpo_terms" IS NOT NULL AS BIGINT) + CAST("disease_names" IS NOT NULL AS BIGINT) + CAST("inheritance" IS NOT NULL AS BIGINT) + CAST("pLI_exac" IS NOT NULL AS BIGINT) + CAST("pLI_gnomad" IS NOT NULL AS BIGINT) + CAST("max_transcript_length" IS NOT NULL AS BIGINT) + CAST("GDI_score" IS NOT NULL AS BIGINT) + CAST("GDI_phred" IS NOT NULL AS BIGINT) + CAST("EDS" IS NOT NULL AS BIGINT) + CAST("RVIS" IS NOT NULL AS BIGINT) AS n_present
FROM gene_lines WHERE NOT coalesce(starts_with(gene_id, '#'), false) AND (CAST("gene_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("gado_zscore" IS NOT NULL AS BIGINT) + CAST("exomiser_gene_pheno_score" IS NOT NULL AS BIGINT) + CAST("hpo_terms" IS NOT NULL AS BIGINT) + CAST("disease_names" IS NOT NULL AS BIGINT) + CAST("inheritance" IS NOT NULL AS BIGINT) + CAST("pLI_exac" IS NOT NULL AS BIGINT) + CAST("pLI_gnomad" IS NOT NULL AS BIGINT) + CAST("max_transcript_length" IS NOT NULL AS BIGINT) + CAST("GDI_score" IS NOT NULL AS BIGINT) + CAST("GDI_phred" IS NOT NULL AS BIGINT) + CAST("EDS" IS NOT NULL AS BIGINT) + CAST("RVIS" IS NOT NULL AS BIGINT)) < 14
UNION ALL
SELECT 'vars' AS file_kind, source_file, line_no, CAST("rec_id" IS NOT NULL AS BIGINT) + CAST("var_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("chr" IS NOT NULL AS BIGINT) + CAST("start" IS NOT NULL AS BIGINT) + CAST("end" IS NOT NULL AS BIGINT) + CAST("ref" IS NOT NULL AS BIGINT) + CAST("alt" IS NOT NULL AS BIGINT) + CAST("var_type" IS NOT NULL AS BIGINT) + CAST("aa_change" IS NOT NULL AS BIGINT) + CAST("known_ids" IS NOT NULL AS BIGINT) + CAST("max_pop_af" IS NOT NULL AS BIGINT) + CAST("cohort_af" IS NOT NULL AS BIGINT) + CAST("cohort_calls" IS NOT NULL AS BIGINT) + CAST("cohort_het" IS NOT NULL AS BIGINT) + CAST("cohort_hom" IS NOT NULL AS BIGINT) + CAST("reg_id" IS NOT NULL AS BIGINT) + CAST("db_source" IS NOT NULL AS BIGINT) + CAST("reg_type" IS NOT NULL AS BIGINT) + CAST("closest_gene_dist" IS NOT NULL AS BIGINT) + CAST("consequence" IS NOT NULL AS BIGINT) + CAST("d_score" IS NOT NULL AS BIGINT) + CAST("a_score" IS NOT NULL AS BIGINT) + CAST("sup_rec" IS NOT NULL AS BIGINT) + CAST("sup_dom" IS NOT NULL AS BIGINT) + CAST("sup_dnm" IS NOT NULL AS BIGINT) + CAST("sup_comphet_mum" IS NOT NULL AS BIGINT) + CAST("sup_comphet_dad" IS NOT NULL AS BIGINT) + CAST("num_hq_calls" IS NOT NULL AS BIGINT) + CAST("hom_aff" IS NOT NULL AS BIGINT) + CAST("hom_unaff" IS NOT NULL AS BIGINT) + CAST("het_aff" IS NOT NULL AS BIGINT) + CAST("het_unaff" IS NOT NULL AS BIGINT) + CAST("CADD_PhredScore" IS NOT NULL AS BIGINT) + CAST("CADD_RawScore" IS NOT NULL AS BIGINT) + CAST("DANN_score" IS NOT NULL AS BIGINT) + CAST("CCR_pct" IS NOT NULL AS BIGINT) + CAST("LoF_tolerance" IS NOT NULL AS BIGINT) + CAST("FIRE_score" IS NOT NULL AS BIGINT) + CAST("LinSight" IS NOT NULL AS BIGINT) + CAST("ReMM_score" IS NOT NULL AS BIGINT) + CAST("dbscSNV_ada" IS NOT NULL AS BIGINT) + CAST("dbscSNV_rf" IS NOT NULL AS BIGINT) + CAST("PhyloP100" IS NOT NULL AS BIGINT) + CAST("REVEL_score" IS NOT NULL AS BIGINT) + CAST("ExPECTO_MAX_VALUE" IS NOT NULL AS BIGINT) + CAST("NCBoost_score" IS NOT NULL AS BIGINT) + CAST("dbNSFP_PP2_HDIV" IS NOT NULL AS BIGINT) + CAST("dbNSFP_PP2_HVAR" IS NOT NULL AS BIGINT) + CAST("SpliceAI_SNP_SpliceAI_max" IS NOT NULL AS BIGINT) + CAST("SpliceAI_SNP_SpliceAI_DP" IS NOT NULL AS BIGINT) + CAST("SpliceAI_INDEL_SpliceAI_max" IS NOT NULL AS BIGINT) + CAST("SpliceAI_INDEL_SpliceAI_DP" IS NOT NULL AS BIGINT) + CAST("MCAP_score" IS NOT NULL AS BIGINT) + CAST("Reg_constraint" IS NOT NULL AS BIGINT) + CAST("LowMappability" IS NOT NULL AS BIGINT) + CAST("LowComplexity" IS NOT NULL AS BIGINT) + CAST("SegDup" IS NOT NULL AS BIGINT) + CAST("RefSeqReg" IS NOT NULL AS BIGINT) + CAST("DNase" IS NOT NULL AS BIGINT) + CAST("TFBS" IS NOT NULL AS BIGINT) + CAST("PanelApp" IS NOT NULL AS BIGINT) + CAST("TopVariableGenes" IS NOT NULL AS BIGINT) + CAST("UCNE" IS NOT NULL AS BIGINT) + CAST("genotypes" IS NOT NULL AS BIGINT) AS n_present
FROM variant_lines WHERE NOT coalesce(starts_with(rec_id, '#'), false) AND (CAST("rec_id" IS NOT NULL AS BIGINT) + CAST("var_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("chr" IS NOT NULL AS BIGINT) + CAST("start" IS NOT NULL AS BIGINT) + CAST("end" IS NOT NULL AS BIGINT) + CAST("ref" IS NOT NULL AS BIGINT) + CAST("alt" IS NOT NULL AS BIGINT) + CAST("var_type" IS NOT NULL AS BIGINT) + CAST("aa_change" IS NOT NULL AS BIGINT) + CAST("known_ids" IS NOT NULL AS BIGINT) + CAST("max_pop_af" IS NOT NULL AS BIGINT) + CAST("cohort_af" IS NOT NULL AS BIGINT) + CAST("cohort_calls" IS NOT NULL AS BIGINT) + CAST("cohort_het" IS NOT NULL AS BIGINT) + CAST("cohort_hom" IS NOT NULL AS BIGINT) + CAST("reg_id" IS NOT NULL AS BIGINT) + CAST("db_source" IS NOT NULL AS BIGINT) + CAST("reg_type" IS NOT NULL AS BIGINT) + CAST("closest_gene_dist" IS NOT NULL AS BIGINT) + CAST("consequence" IS NOT NULL AS BIGINT) + CAST("d_score" IS NOT NULL AS BIGINT) + CAST("a_score" IS NOT NULL AS BIGINT) + CAST("sup_rec" IS NOT NULL AS BIGINT) + CAST("sup_dom" IS NOT NULL AS BIGINT) + CAST("sup_dnm" IS NOT NULL AS BIGINT) + CAST("sup_comphet_mum" IS NOT NULL AS BIGINT) + CAST("sup_comphet_dad" IS NOT NULL AS BIGINT) + CAST("num_hq_calls" IS NOT NULL AS BIGINT) + CAST("hom_aff" IS NOT NULL AS BIGINT) + CAST("hom_unaff" IS NOT NULL AS BIGINT) + CAST("het_aff" IS NOT NULL AS BIGINT) + CAST("het_unaff" IS NOT NULL AS BIGINT) + CAST("CADD_PhredScore" IS NOT NULL AS BIGINT) + CAST("CADD_RawScore" IS NOT NULL AS BIGINT) + CAST("DANN_score" IS NOT NULL AS BIGINT) + CAST("CCR_pct" IS NOT NULL AS BIGINT) + CAST("LoF_tolerance" IS NOT NULL AS BIGINT) + CAST("FIRE_score" IS NOT NULL AS BIGINT) + CAST("LinSight" IS NOT NULL AS BIGINT) + CAST("ReMM_score" IS NOT NULL AS BIGINT) + CAST("dbscSNV_ada" IS NOT NULL AS BIGINT) + CAST("dbscSNV_rf" IS NOT NULL AS BIGINT) + CAST("PhyloP100" IS NOT NULL AS BIGINT) + CAST("REVEL_score" IS NOT NULL AS BIGINT) + CAST("ExPECTO_MAX_VALUE" IS NOT NULL AS BIGINT) + CAST("NCBoost_score" IS NOT NULL AS BIGINT) + CAST("dbNSFP_PP2_HDIV" IS NOT NULL AS BIGINT) + CAST("dbNSFP_PP2_HVAR" IS NOT NULL AS BIGINT) + CAST("SpliceAI_SNP_SpliceAI_max" IS NOT NULL AS BIGINT) + CAST("SpliceAI_SNP_SpliceAI_DP" IS NOT NULL AS BIGINT) + CAST("SpliceAI_INDEL_SpliceAI_max" IS NOT NULL AS BIGINT) + CAST("SpliceAI_INDEL_SpliceAI_DP" IS NOT NULL AS BIGINT) + CAST("MCAP_score" IS NOT NULL AS BIGINT) + CAST("Reg_constraint" IS NOT NULL AS BIGINT) + CAST("LowMappability" IS NOT NULL AS BIGINT) + CAST("LowComplexity" IS NOT NULL AS BIGINT) + CAST("SegDup" IS NOT NULL AS BIGINT) + CAST("RefSeqReg" IS NOT NULL AS BIGINT) + CAST("DNase" IS NOT NULL AS BIGINT) + CAST("TFBS" IS NOT NULL AS BIGINT) + CAST("PanelApp" IS NOT NULL AS BIGINT) + CAST("TopVariableGenes" IS NOT NULL AS BIGINT) + CAST("UCNE" IS NOT NULL AS BIGINT) + CAST("genotypes" IS NOT NULL AS BIGINT)) < 65
UNION ALL
SELECT 'comphet' AS file_kind, source_file, line_no, CAST("rec_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("v1" IS NOT NULL AS BIGINT) + CAST("v2" IS NOT NULL AS BIGINT) + CAST("num_aff" IS NOT NULL AS BIGINT) AS n_present
FROM comphet_lines WHERE NOT coalesce(starts_with(rec_id, '#'), false) AND (CAST("rec_id" IS NOT NULL AS BIGINT) + CAST("gene" IS NOT NULL AS BIGINT) + CAST("v1" IS NOT NULL AS BIGINT) + CAST("v2" IS NOT NULL AS BIGINT) + CAST("num_aff" IS NOT NULL AS BIGINT)) < 5
