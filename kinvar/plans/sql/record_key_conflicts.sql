SELECT var_dbID, manifest_line, line_no, kept_line_no, same_content FROM (
  SELECT var_dbID, manifest_line, line_no, first_value(line_no) OVER w AS kept_line_no,
    ("rec_id" IS NOT DISTINCT FROM first_value("rec_id") OVER w)
    AND ("var_id" IS NOT DISTINCT FROM first_value("var_id") OVER w)
    AND ("gene" IS NOT DISTINCT FROM first_value("gene") OVER w)
    AND ("chr" IS NOT DISTINCT FROM first_value("chr") OVER w)
    AND ("start" IS NOT DISTINCT FROM first_value("start") OVER w)
    AND ("end" IS NOT DISTINCT FROM first_value("end") OVER w)
    AND ("ref" IS NOT DISTINCT FROM first_value("ref") OVER w)
    AND ("alt" IS NOT DISTINCT FROM first_value("alt") OVER w)
    AND ("var_type" IS NOT DISTINCT FROM first_value("var_type") OVER w)
    AND ("aa_change" IS NOT DISTINCT FROM first_value("aa_change") OVER w)
    AND ("known_ids" IS NOT DISTINCT FROM first_value("known_ids") OVER w)
    AND ("max_pop_af" IS NOT DISTINCT FROM first_value("max_pop_af") OVER w)
    AND ("cohort_af" IS NOT DISTINCT FROM first_value("cohort_af") OVER w)
    AND ("cohort_calls" IS NOT DISTINCT FROM first_value("cohort_calls") OVER w)
    AND ("cohort_het" IS NOT DISTINCT FROM first_value("cohort_het") OVER w)
    AND ("cohort_hom" IS NOT DISTINCT FROM first_value("cohort_hom") OVER w)
    AND ("reg_id" IS NOT DISTINCT FROM first_value("reg_id") OVER w)
    AND ("db_source" IS NOT DISTINCT FROM first_value("db_source") OVER w)
    AND ("reg_type" IS NOT DISTINCT FROM first_value("reg_type") OVER w)
    AND ("closest_gene_dist" IS NOT DISTINCT FROM first_value("closest_gene_dist") OVER w)
    AND ("consequence" IS NOT DISTINCT FROM first_value("consequence") OVER w)
    AND ("d_score" IS NOT DISTINCT FROM first_value("d_score") OVER w)
    AND ("a_score" IS NOT DISTINCT FROM first_value("a_score") OVER w)
    AND ("sup_rec" IS NOT DISTINCT FROM first_value("sup_rec") OVER w)
    AND ("sup_dom" IS NOT DISTINCT FROM first_value("sup_dom") OVER w)
    AND ("sup_dnm" IS NOT DISTINCT FROM first_value("sup_dnm") OVER w)
    AND ("sup_comphet_mum" IS NOT DISTINCT FROM first_value("sup_comphet_mum") OVER w)
    AND ("sup_comphet_dad" IS NOT DISTINCT FROM first_value("sup_comphet_dad") OVER w)
    AND ("num_hq_calls" IS NOT DISTINCT FROM first_value("num_hq_calls") OVER w)
    AND ("hom_aff" IS NOT DISTINCT FROM first_value("hom_aff") OVER w)
    AND ("hom_unaff" IS NOT DISTINCT FROM first_value("hom_unaff") OVER w)
    AND ("het_aff" IS NOT DISTINCT FROM first_value("het_aff") OVER w)
    AND ("het_unaff" IS NOT DISTINCT FROM first_value("het_unaff") OVER w)
    AND ("CADD_PhredScore" IS NOT DISTINCT FROM first_value("CADD_PhredScore") OVER w)
    AND ("CADD_RawScore" IS NOT DISTINCT FROM first_value("CADD_RawScore") OVER w)
    AND ("DANN_score" IS NOT DISTINCT FROM first_value("DANN_score") OVER w)
    AND ("CCR_pct" IS NOT DISTINCT FROM first_value("CCR_pct") OVER w)
    AND ("LoF_tolerance" IS NOT DISTINCT FROM first_value("LoF_tolerance") OVER w)
    AND ("FIRE_score" IS NOT DISTINCT FROM first_value("FIRE_score") OVER w)
    AND ("LinSight" IS NOT DISTINCT FROM first_value("LinSight") OVER w)
    AND ("ReMM_score" IS NOT DISTINCT FROM first_value("ReMM_score") OVER w)
    AND ("dbscSNV_ada" IS NOT DISTINCT FROM first_value("dbscSNV_ada") OVER w)
    AND ("dbscSNV_rf" IS NOT DISTINCT FROM first_value("dbscSNV_rf") OVER w)
    AND ("PhyloP100" IS NOT DISTINCT FROM first_value("PhyloP100") OVER w)
    AND ("REVEL_score" IS NOT DISTINCT FROM first_value("REVEL_score") OVER w)
    AND ("ExPECTO_MAX_VALUE" IS NOT DISTINCT FROM first_value("ExPECTO_MAX_VALUE") OVER w)
    AND ("NCBoost_score" IS NOT DISTINCT FROM first_value("NCBoost_score") OVER w)
    AND ("dbNSFP_PP2_HDIV" IS NOT DISTINCT FROM first_value("dbNSFP_PP2_HDIV") OVER w)
    AND ("dbNSFP_PP2_HVAR" IS NOT DISTINCT FROM first_value("dbNSFP_PP2_HVAR") OVER w)
    AND ("SpliceAI_SNP_SpliceAI_max" IS NOT DISTINCT FROM first_value("SpliceAI_SNP_SpliceAI_max") OVER w)
    AND ("SpliceAI_SNP_SpliceAI_DP" IS NOT DISTINCT FROM first_value("SpliceAI_SNP_SpliceAI_DP") OVER w)
    AND ("SpliceAI_INDEL_SpliceAI_max" IS NOT DISTINCT FROM first_value("SpliceAI_INDEL_SpliceAI_max") OVER w)
    AND ("SpliceAI_INDEL_SpliceAI_DP" IS NOT DISTINCT FROM first_value("SpliceAI_INDEL_SpliceAI_DP") OVER w)
    AND ("MCAP_score" IS NOT DISTINCT FROM first_value("MCAP_score") OVER w)
    AND ("Reg_constraint" IS NOT DISTINCT FROM first_value("Reg_constraint") OVER w)
    AND ("LowMappability" IS NOT DISTINCT FROM first_value("LowMappability") OVER w)
    AND ("LowComplexity" IS NOT DISTINCT FROM first_value("LowComplexity") OVER w)
    AND ("SegDup" IS NOT DISTINCT FROM first_value("SegDup") OVER w)
    AND ("RefSeqReg" IS NOT DISTINCT FROM first_value("RefSeqReg") OVER w)
    AND ("DNase" IS NOT DISTINCT FROM first_value("DNase") OVER w)
    AND ("TFBS" IS NOT DISTINCT FROM first_value("TFBS") OVER w)
    AND ("PanelApp" IS NOT DISTINCT FROM first_value("PanelApp") OVER w)
    AND ("TopVariableGenes" IS NOT DISTINCT FROM first_value("TopVariableGenes") OVER w)
    AND ("UCNE" IS NOT DISTINCT FROM first_value("UCNE") OVER w) AS same_content,
    row_number() OVER w AS rn
  FROM typed_records
  WINDOW w AS (PARTITION BY var_dbID ORDER BY manifest_line, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn > 1
