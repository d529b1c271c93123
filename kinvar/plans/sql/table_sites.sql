SELECT var_uniqueID AS var_dbID, "chr", "start", "end", "ref", "alt", "var_type", "known_ids", "max_pop_af", "cohort_af", "cohort_calls", "cohort_het", "cohort_hom", "CADD_PhredScore", "CADD_RawScore", "DANN_score", "CCR_pct", "LoF_tolerance", "FIRE_score", "LinSight", "ReMM_score", "dbscSNV_ada", "dbscSNV_rf", "PhyloP100", "REVEL_score", "ExPECTO_MAX_VALUE", "NCBoost_score", "dbNSFP_PP2_HDIV", "dbNSFP_PP2_HVAR", "SpliceAI_SNP_SpliceAI_max", "SpliceAI_SNP_SpliceAI_DP", "SpliceAI_INDEL_SpliceAI_max", "SpliceAI_INDEL_SpliceAI_DP", "MCAP_score", "Reg_constraint", "LowMappability", "LowComplexity", "SegDup", "RefSeqReg", "DNase", "TFBS", "PanelApp", "TopVariableGenes", "UCNE"
FROM typed_records
QUALIFY row_number() OVER (PARTITION BY var_uniqueID ORDER BY manifest_line, line_no) = 1
