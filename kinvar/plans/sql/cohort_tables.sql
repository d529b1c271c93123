-- Reference definitions of the cohort tables, written for DuckDB over the landed line
-- tables (registered as views under their names).  Each query file appends one SELECT.
-- These use window ranks, IN subqueries and OR joins, independently of the Spark plans.
WITH
valid_manifest AS (
  SELECT manifest_line, pedigree AS pid,
    CAST(CAST(n_all_samples AS DOUBLE) AS BIGINT) AS n_all,
    CAST(CAST(n_affected_samples AS DOUBLE) AS BIGINT) AS n_affected,
    pedigree_file, gado_file, gene_file, variant_file, comphet_file, received_at
  FROM pedigree_manifest
  WHERE pedigree IS NOT NULL AND pedigree_file IS NOT NULL AND gado_file IS NOT NULL
    AND gene_file IS NOT NULL AND variant_file IS NOT NULL AND comphet_file IS NOT NULL
    AND regexp_full_match(n_all_samples, '[0-9]+(\.0*)?')
    AND regexp_full_match(n_affected_samples, '[0-9]+(\.0*)?')
),
var_complete AS (
  SELECT * FROM variant_lines
  WHERE NOT starts_with(rec_id, '#') AND "rec_id" IS NOT NULL AND "var_id" IS NOT NULL AND "gene" IS NOT NULL AND "chr" IS NOT NULL AND "start" IS NOT NULL AND "end" IS NOT NULL AND "ref" IS NOT NULL AND "alt" IS NOT NULL AND "var_type" IS NOT NULL AND "aa_change" IS NOT NULL AND "known_ids" IS NOT NULL AND "max_pop_af" IS NOT NULL AND "cohort_af" IS NOT NULL AND "cohort_calls" IS NOT NULL AND "cohort_het" IS NOT NULL AND "cohort_hom" IS NOT NULL AND "reg_id" IS NOT NULL AND "db_source" IS NOT NULL AND "reg_type" IS NOT NULL AND "closest_gene_dist" IS NOT NULL AND "consequence" IS NOT NULL AND "d_score" IS NOT NULL AND "a_score" IS NOT NULL AND "sup_rec" IS NOT NULL AND "sup_dom" IS NOT NULL AND "sup_dnm" IS NOT NULL AND "sup_comphet_mum" IS NOT NULL AND "sup_comphet_dad" IS NOT NULL AND "num_hq_calls" IS NOT NULL AND "hom_aff" IS NOT NULL AND "hom_unaff" IS NOT NULL AND "het_aff" IS NOT NULL AND "het_unaff" IS NOT NULL AND "CADD_PhredScore" IS NOT NULL AND "CADD_RawScore" IS NOT NULL AND "DANN_score" IS NOT NULL AND "CCR_pct" IS NOT NULL AND "LoF_tolerance" IS NOT NULL AND "FIRE_score" IS NOT NULL AND "LinSight" IS NOT NULL AND "ReMM_score" IS NOT NULL AND "dbscSNV_ada" IS NOT NULL AND "dbscSNV_rf" IS NOT NULL AND "PhyloP100" IS NOT NULL AND "REVEL_score" IS NOT NULL AND "ExPECTO_MAX_VALUE" IS NOT NULL AND "NCBoost_score" IS NOT NULL AND "dbNSFP_PP2_HDIV" IS NOT NULL AND "dbNSFP_PP2_HVAR" IS NOT NULL AND "SpliceAI_SNP_SpliceAI_max" IS NOT NULL AND "SpliceAI_SNP_SpliceAI_DP" IS NOT NULL AND "SpliceAI_INDEL_SpliceAI_max" IS NOT NULL AND "SpliceAI_INDEL_SpliceAI_DP" IS NOT NULL AND "MCAP_score" IS NOT NULL AND "Reg_constraint" IS NOT NULL AND "LowMappability" IS NOT NULL AND "LowComplexity" IS NOT NULL AND "SegDup" IS NOT NULL AND "RefSeqReg" IS NOT NULL AND "DNase" IS NOT NULL AND "TFBS" IS NOT NULL AND "PanelApp" IS NOT NULL AND "TopVariableGenes" IS NOT NULL AND "UCNE" IS NOT NULL AND "genotypes" IS NOT NULL
),
ped_complete AS (
  SELECT * FROM ped_lines WHERE NOT starts_with(pid, '#') AND "pid" IS NOT NULL AND "sample_id" IS NOT NULL AND "father_id" IS NOT NULL AND "mother_id" IS NOT NULL AND "sex" IS NOT NULL AND "affected" IS NOT NULL
),
gene_complete AS (
  SELECT * FROM gene_lines WHERE NOT starts_with(gene_id, '#') AND "gene_id" IS NOT NULL AND "gene" IS NOT NULL AND "gado_zscore" IS NOT NULL AND "exomiser_gene_pheno_score" IS NOT NULL AND "hpo_terms" IS NOT NULL AND "disease_names" IS NOT NULL AND "inheritance" IS NOT NULL AND "pLI_exac" IS NOT NULL AND "pLI_gnomad" IS NOT NULL AND "max_transcript_length" IS NOT NULL AND "GDI_score" IS NOT NULL AND "GDI_phred" IS NOT NULL AND "EDS" IS NOT NULL AND "RVIS" IS NOT NULL
),
comphet_complete AS (
  SELECT * FROM comphet_lines WHERE NOT starts_with(rec_id, '#') AND "rec_id" IS NOT NULL AND "gene" IS NOT NULL AND "v1" IS NOT NULL AND "v2" IS NOT NULL AND "num_aff" IS NOT NULL
),
typed_records AS (
  SELECT m.manifest_line, v.line_no, m.pid || '_' || v.rec_id AS var_dbID,
    v.chr || '_' || v.start || '_' || v.ref || '_' || v.alt AS var_uniqueID,
    m.pid, m.n_affected AS tot_aff, v.source_file, v.genotypes,
    "rec_id" AS "rec_id",
    "var_id" AS "var_id",
    "gene" AS "gene",
    "chr" AS "chr",
    CASE WHEN regexp_full_match("start", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("start" AS DOUBLE) = floor(CAST("start" AS DOUBLE)) THEN CAST(CAST("start" AS DOUBLE) AS BIGINT) END AS "start",
    CASE WHEN regexp_full_match("end", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("end" AS DOUBLE) = floor(CAST("end" AS DOUBLE)) THEN CAST(CAST("end" AS DOUBLE) AS BIGINT) END AS "end",
    "ref" AS "ref",
    "alt" AS "alt",
    "var_type" AS "var_type",
    CASE WHEN "aa_change" <> 'NA' THEN "aa_change" END AS "aa_change",
    CASE WHEN "known_ids" <> 'NA' THEN "known_ids" END AS "known_ids",
    CASE WHEN regexp_full_match("max_pop_af", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("max_pop_af" AS DOUBLE) END AS "max_pop_af",
    CASE WHEN regexp_full_match("cohort_af", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("cohort_af" AS DOUBLE) END AS "cohort_af",
    CASE WHEN regexp_full_match("cohort_calls", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("cohort_calls" AS DOUBLE) = floor(CAST("cohort_calls" AS DOUBLE)) THEN CAST(CAST("cohort_calls" AS DOUBLE) AS BIGINT) END AS "cohort_calls",
    CASE WHEN regexp_full_match("cohort_het", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("cohort_het" AS DOUBLE) = floor(CAST("cohort_het" AS DOUBLE)) THEN CAST(CAST("cohort_het" AS DOUBLE) AS BIGINT) END AS "cohort_het",
    CASE WHEN regexp_full_match("cohort_hom", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("cohort_hom" AS DOUBLE) = floor(CAST("cohort_hom" AS DOUBLE)) THEN CAST(CAST("cohort_hom" AS DOUBLE) AS BIGINT) END AS "cohort_hom",
    CASE WHEN "reg_id" <> 'NA' THEN "reg_id" END AS "reg_id",
    "db_source" AS "db_source",
    "reg_type" AS "reg_type",
    CASE WHEN regexp_full_match("closest_gene_dist", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("closest_gene_dist" AS DOUBLE) = floor(CAST("closest_gene_dist" AS DOUBLE)) THEN CAST(CAST("closest_gene_dist" AS DOUBLE) AS BIGINT) END AS "closest_gene_dist",
    "consequence" AS "consequence",
    CASE WHEN regexp_full_match("d_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("d_score" AS DOUBLE) END AS "d_score",
    CASE WHEN regexp_full_match("a_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("a_score" AS DOUBLE) END AS "a_score",
    CASE WHEN regexp_full_match("sup_rec", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("sup_rec" AS DOUBLE) = floor(CAST("sup_rec" AS DOUBLE)) THEN CAST(CAST("sup_rec" AS DOUBLE) AS BIGINT) END AS "sup_rec",
    CASE WHEN regexp_full_match("sup_dom", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("sup_dom" AS DOUBLE) = floor(CAST("sup_dom" AS DOUBLE)) THEN CAST(CAST("sup_dom" AS DOUBLE) AS BIGINT) END AS "sup_dom",
    CASE WHEN regexp_full_match("sup_dnm", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("sup_dnm" AS DOUBLE) = floor(CAST("sup_dnm" AS DOUBLE)) THEN CAST(CAST("sup_dnm" AS DOUBLE) AS BIGINT) END AS "sup_dnm",
    CASE WHEN "sup_comphet_mum" NOT IN ('NA', '') THEN "sup_comphet_mum" END AS "sup_comphet_mum",
    CASE WHEN "sup_comphet_dad" NOT IN ('NA', '') THEN "sup_comphet_dad" END AS "sup_comphet_dad",
    CASE WHEN regexp_full_match("num_hq_calls", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("num_hq_calls" AS DOUBLE) = floor(CAST("num_hq_calls" AS DOUBLE)) THEN CAST(CAST("num_hq_calls" AS DOUBLE) AS BIGINT) END AS "num_hq_calls",
    CASE WHEN regexp_full_match("hom_aff", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("hom_aff" AS DOUBLE) = floor(CAST("hom_aff" AS DOUBLE)) THEN CAST(CAST("hom_aff" AS DOUBLE) AS BIGINT) END AS "hom_aff",
    CASE WHEN regexp_full_match("hom_unaff", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("hom_unaff" AS DOUBLE) = floor(CAST("hom_unaff" AS DOUBLE)) THEN CAST(CAST("hom_unaff" AS DOUBLE) AS BIGINT) END AS "hom_unaff",
    CASE WHEN regexp_full_match("het_aff", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("het_aff" AS DOUBLE) = floor(CAST("het_aff" AS DOUBLE)) THEN CAST(CAST("het_aff" AS DOUBLE) AS BIGINT) END AS "het_aff",
    CASE WHEN regexp_full_match("het_unaff", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("het_unaff" AS DOUBLE) = floor(CAST("het_unaff" AS DOUBLE)) THEN CAST(CAST("het_unaff" AS DOUBLE) AS BIGINT) END AS "het_unaff",
    CASE WHEN regexp_full_match("CADD_PhredScore", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("CADD_PhredScore" AS DOUBLE) END AS "CADD_PhredScore",
    CASE WHEN regexp_full_match("CADD_RawScore", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("CADD_RawScore" AS DOUBLE) END AS "CADD_RawScore",
    CASE WHEN regexp_full_match("DANN_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("DANN_score" AS DOUBLE) END AS "DANN_score",
    CASE WHEN regexp_full_match("CCR_pct", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("CCR_pct" AS DOUBLE) END AS "CCR_pct",
    CASE WHEN regexp_full_match("LoF_tolerance", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("LoF_tolerance" AS DOUBLE) END AS "LoF_tolerance",
    CASE WHEN regexp_full_match("FIRE_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("FIRE_score" AS DOUBLE) END AS "FIRE_score",
    CASE WHEN regexp_full_match("LinSight", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("LinSight" AS DOUBLE) END AS "LinSight",
    CASE WHEN regexp_full_match("ReMM_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("ReMM_score" AS DOUBLE) END AS "ReMM_score",
    CASE WHEN regexp_full_match("dbscSNV_ada", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("dbscSNV_ada" AS DOUBLE) END AS "dbscSNV_ada",
    CASE WHEN regexp_full_match("dbscSNV_rf", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("dbscSNV_rf" AS DOUBLE) END AS "dbscSNV_rf",
    CASE WHEN regexp_full_match("PhyloP100", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("PhyloP100" AS DOUBLE) END AS "PhyloP100",
    CASE WHEN regexp_full_match("REVEL_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("REVEL_score" AS DOUBLE) END AS "REVEL_score",
    CASE WHEN regexp_full_match("ExPECTO_MAX_VALUE", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("ExPECTO_MAX_VALUE" AS DOUBLE) END AS "ExPECTO_MAX_VALUE",
    CASE WHEN regexp_full_match("NCBoost_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("NCBoost_score" AS DOUBLE) END AS "NCBoost_score",
    CASE WHEN regexp_full_match("dbNSFP_PP2_HDIV", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("dbNSFP_PP2_HDIV" AS DOUBLE) END AS "dbNSFP_PP2_HDIV",
    CASE WHEN regexp_full_match("dbNSFP_PP2_HVAR", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("dbNSFP_PP2_HVAR" AS DOUBLE) END AS "dbNSFP_PP2_HVAR",
    CASE WHEN regexp_full_match("SpliceAI_SNP_SpliceAI_max", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("SpliceAI_SNP_SpliceAI_max" AS DOUBLE) END AS "SpliceAI_SNP_SpliceAI_max",
    CASE WHEN regexp_full_match("SpliceAI_SNP_SpliceAI_DP", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("SpliceAI_SNP_SpliceAI_DP" AS DOUBLE) END AS "SpliceAI_SNP_SpliceAI_DP",
    CASE WHEN regexp_full_match("SpliceAI_INDEL_SpliceAI_max", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("SpliceAI_INDEL_SpliceAI_max" AS DOUBLE) END AS "SpliceAI_INDEL_SpliceAI_max",
    CASE WHEN regexp_full_match("SpliceAI_INDEL_SpliceAI_DP", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("SpliceAI_INDEL_SpliceAI_DP" AS DOUBLE) END AS "SpliceAI_INDEL_SpliceAI_DP",
    CASE WHEN regexp_full_match("MCAP_score", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("MCAP_score" AS DOUBLE) END AS "MCAP_score",
    CASE WHEN regexp_full_match("Reg_constraint", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST("Reg_constraint" AS DOUBLE) END AS "Reg_constraint",
    CASE WHEN regexp_full_match("LowMappability", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("LowMappability" AS DOUBLE) = floor(CAST("LowMappability" AS DOUBLE)) THEN CAST(CAST("LowMappability" AS DOUBLE) AS BIGINT) END AS "LowMappability",
    CASE WHEN regexp_full_match("LowComplexity", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("LowComplexity" AS DOUBLE) = floor(CAST("LowComplexity" AS DOUBLE)) THEN CAST(CAST("LowComplexity" AS DOUBLE) AS BIGINT) END AS "LowComplexity",
    CASE WHEN regexp_full_match("SegDup", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("SegDup" AS DOUBLE) = floor(CAST("SegDup" AS DOUBLE)) THEN CAST(CAST("SegDup" AS DOUBLE) AS BIGINT) END AS "SegDup",
    CASE WHEN regexp_full_match("RefSeqReg", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("RefSeqReg" AS DOUBLE) = floor(CAST("RefSeqReg" AS DOUBLE)) THEN CAST(CAST("RefSeqReg" AS DOUBLE) AS BIGINT) END AS "RefSeqReg",
    CASE WHEN regexp_full_match("DNase", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("DNase" AS DOUBLE) = floor(CAST("DNase" AS DOUBLE)) THEN CAST(CAST("DNase" AS DOUBLE) AS BIGINT) END AS "DNase",
    CASE WHEN regexp_full_match("TFBS", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("TFBS" AS DOUBLE) = floor(CAST("TFBS" AS DOUBLE)) THEN CAST(CAST("TFBS" AS DOUBLE) AS BIGINT) END AS "TFBS",
    CASE WHEN regexp_full_match("PanelApp", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("PanelApp" AS DOUBLE) = floor(CAST("PanelApp" AS DOUBLE)) THEN CAST(CAST("PanelApp" AS DOUBLE) AS BIGINT) END AS "PanelApp",
    CASE WHEN regexp_full_match("TopVariableGenes", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("TopVariableGenes" AS DOUBLE) = floor(CAST("TopVariableGenes" AS DOUBLE)) THEN CAST(CAST("TopVariableGenes" AS DOUBLE) AS BIGINT) END AS "TopVariableGenes",
    CASE WHEN regexp_full_match("UCNE", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST("UCNE" AS DOUBLE) = floor(CAST("UCNE" AS DOUBLE)) THEN CAST(CAST("UCNE" AS DOUBLE) AS BIGINT) END AS "UCNE"
  FROM var_complete v JOIN valid_manifest m ON v.source_file = m.variant_file
),
vars_wide AS (
  SELECT * EXCLUDE (manifest_line, line_no, source_file, genotypes) FROM typed_records
  QUALIFY row_number() OVER (PARTITION BY var_dbID ORDER BY manifest_line, line_no) = 1
),
family AS (
  SELECT pid, n_all, n_affected FROM valid_manifest
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY manifest_line) = 1
),
gado_tagged AS (
  SELECT m.manifest_line, m.pid, g.line_no, g.gene, g.rank,
    count(*) OVER (PARTITION BY m.manifest_line) AS n_lines
  FROM gado_lines g JOIN valid_manifest m ON g.source_file = m.gado_file
  WHERE NOT starts_with(g.probe_id, '#')
),
gado_percentile AS (
  SELECT manifest_line, pid, gene, CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(rank AS DOUBLE) = floor(CAST(rank AS DOUBLE)) THEN CAST(CAST(rank AS DOUBLE) AS BIGINT) END AS rank, n_lines,
    CAST(printf('%.3f', 1 - CASE WHEN regexp_full_match(rank, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(rank AS DOUBLE) = floor(CAST(rank AS DOUBLE)) THEN CAST(CAST(rank AS DOUBLE) AS BIGINT) END / n_lines) AS DOUBLE) AS gado_perc
  FROM gado_tagged
  QUALIFY row_number() OVER (PARTITION BY manifest_line, gene ORDER BY line_no DESC) = 1
),
genes_hpo AS (
  SELECT k.pid, k.gene, k.gado_zscore, k.exomiser_gene_pheno_score, p.gado_perc
  FROM (
    SELECT m.manifest_line, m.pid, g.gene,
      CASE WHEN regexp_full_match(g.gado_zscore, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.gado_zscore AS DOUBLE) END AS gado_zscore,
      CASE WHEN regexp_full_match(g.exomiser_gene_pheno_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(g.exomiser_gene_pheno_score AS DOUBLE) END AS exomiser_gene_pheno_score
    FROM gene_complete g JOIN valid_manifest m ON g.source_file = m.gene_file
    QUALIFY row_number() OVER (PARTITION BY m.pid, g.gene ORDER BY m.manifest_line, g.line_no) = 1
  ) k LEFT JOIN gado_percentile p ON p.manifest_line = k.manifest_line AND p.gene = k.gene
),
comphet AS (
  SELECT m.pid || '_' || c.rec_id AS var_dbID, m.pid, m.n_affected AS tot_aff, c.gene,
    m.pid || '_' || c.v1 AS v1, m.pid || '_' || c.v2 AS v2, CASE WHEN regexp_full_match(c.num_aff, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(c.num_aff AS DOUBLE) = floor(CAST(c.num_aff AS DOUBLE)) THEN CAST(CAST(c.num_aff AS DOUBLE) AS BIGINT) END AS num_aff
  FROM comphet_complete c JOIN valid_manifest m ON c.source_file = m.comphet_file
  QUALIFY row_number() OVER (PARTITION BY m.pid || '_' || c.rec_id ORDER BY m.manifest_line, c.line_no) = 1
),
rare_vars AS (
  SELECT * FROM vars_wide WHERE max_pop_af < 0.01 AND cohort_af < 0.05
),
comphet_rare AS (
  SELECT * FROM comphet
  WHERE v1 IN (SELECT var_dbID FROM rare_vars) AND v2 IN (SELECT var_dbID FROM rare_vars)
),
splice_members AS (
  SELECT var_dbID FROM rare_vars
  WHERE (SpliceAI_SNP_SpliceAI_max >= 0.6 OR SpliceAI_INDEL_SpliceAI_max >= 0.6)
    AND consequence IN ('splice_acceptor_variant', 'splice_donor_variant', '5_prime_UTR_variant',
      'promoter_variant', 'intron_variant', 'synonymous_variant',
      'non_coding_transcript_exon_variant', 'splice_region_variant')
),
exonic_sv_members AS (
  SELECT var_dbID FROM rare_vars
  WHERE var_type IN ('DEL', 'DUP', 'INS', 'INV', 'DEL:MEI') AND consequence = 'exonic_sv'
),
reg_sv_members AS (
  SELECT var_dbID FROM rare_vars
  WHERE var_type IN ('DEL', 'DUP', 'INS', 'INV', 'DEL:MEI')
    AND consequence IN ('enhancer_variant', 'silencer_variant', 'insulator_variant', 'bivalent_variant')
),
coding_for_splice_members AS (
  SELECT var_dbID FROM rare_vars
  WHERE consequence IN ('stop_gained', 'frameshift_variant', 'exonic_sv', 'missense_variant',
    'start_lost', 'stop_lost')
),
coding_for_sv_members AS (
  SELECT var_dbID FROM rare_vars
  WHERE consequence IN ('stop_gained', 'frameshift_variant', 'missense_variant', 'start_lost',
    'stop_lost', 'splice_acceptor_variant', 'splice_donor_variant')
),
comphet_splice AS (
  SELECT * FROM comphet_rare WHERE num_aff = tot_aff
    AND (v1 IN (SELECT var_dbID FROM splice_members) OR v2 IN (SELECT var_dbID FROM splice_members))
),
comphet_splice_coding AS (
  SELECT * FROM comphet_splice
  WHERE v1 IN (SELECT var_dbID FROM coding_for_splice_members)
     OR v2 IN (SELECT var_dbID FROM coding_for_splice_members)
),
comphet_exonic_sv AS (
  SELECT * FROM comphet_rare WHERE num_aff = tot_aff
    AND (v1 IN (SELECT var_dbID FROM exonic_sv_members) OR v2 IN (SELECT var_dbID FROM exonic_sv_members))
),
comphet_exonic_sv_coding AS (
  SELECT * FROM comphet_exonic_sv
  WHERE v1 IN (SELECT var_dbID FROM coding_for_sv_members)
     OR v2 IN (SELECT var_dbID FROM coding_for_sv_members)
),
comphet_2exonic_sv AS (
  SELECT * FROM comphet_rare WHERE num_aff = tot_aff
    AND v1 IN (SELECT var_dbID FROM exonic_sv_members) AND v2 IN (SELECT var_dbID FROM exonic_sv_members)
),
comphet_reg_sv AS (
  SELECT * FROM comphet_rare WHERE num_aff = tot_aff
    AND (v1 IN (SELECT var_dbID FROM reg_sv_members) OR v2 IN (SELECT var_dbID FROM reg_sv_members))
),
comphet_reg_sv_coding AS (
  SELECT * FROM comphet_reg_sv
  WHERE v1 IN (SELECT var_dbID FROM coding_for_sv_members)
     OR v2 IN (SELECT var_dbID FROM coding_for_sv_members)
),
rare_annotated AS (
  SELECT r.*, f.n_all, h.gado_perc
  FROM rare_vars r JOIN family f ON f.pid = r.pid JOIN genes_hpo h ON h.pid = r.pid AND h.gene = r.gene
),
header_cols AS (
  SELECT source_file, unnest(genotype_columns) AS name,
    generate_subscripts(genotype_columns, 1) - 1 AS pos
  FROM variant_file_headers
),
gt_cols AS (
  SELECT source_file, name, pos, row_number() OVER (PARTITION BY source_file ORDER BY pos) AS i
  FROM header_cols WHERE starts_with(name, 'GT_')
),
gq_cols AS (
  SELECT source_file, name, pos, row_number() OVER (PARTITION BY source_file ORDER BY pos) AS i
  FROM header_cols WHERE starts_with(name, 'GQ_')
),
header_samples AS (
  SELECT gt.source_file, substr(gt.name, 4) AS sample, gt.pos AS gt_pos, gq.pos AS gq_pos,
    coalesce(substr(gq.name, 4) = substr(gt.name, 4), false) AS name_match,
    count(*) OVER (PARTITION BY gt.source_file) AS n_samples
  FROM gt_cols gt LEFT JOIN gq_cols gq ON gq.source_file = gt.source_file AND gq.i = gt.i
),
samples_ordered AS (
  SELECT p.pid, p.sample_id, p.father_id, p.mother_id,
    CASE WHEN regexp_full_match(p.sex, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(p.sex AS DOUBLE) = floor(CAST(p.sex AS DOUBLE)) THEN CAST(CAST(p.sex AS DOUBLE) AS BIGINT) END AS sex, CASE WHEN regexp_full_match(p.affected, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(p.affected AS DOUBLE) = floor(CAST(p.affected AS DOUBLE)) THEN CAST(CAST(p.affected AS DOUBLE) AS BIGINT) END AS affected, m.manifest_line, p.line_no
  FROM ped_complete p JOIN valid_manifest m ON p.source_file = m.pedigree_file
  QUALIFY row_number() OVER (PARTITION BY p.pid, p.sample_id ORDER BY m.manifest_line, p.line_no) = 1
),
samples AS (
  SELECT pid, sample_id, father_id, mother_id, sex, affected FROM samples_ordered
),
genos AS (
  SELECT var_uniqueID, sampleID, pid, GT, GQ FROM (
    SELECT t.var_uniqueID, gt.sample AS sampleID, t.pid,
      CASE WHEN regexp_full_match(t.genotypes[gt.gt_pos + 1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(t.genotypes[gt.gt_pos + 1] AS DOUBLE) = floor(CAST(t.genotypes[gt.gt_pos + 1] AS DOUBLE)) THEN CAST(CAST(t.genotypes[gt.gt_pos + 1] AS DOUBLE) AS BIGINT) END AS GT,
      CASE WHEN regexp_full_match(t.genotypes[gt.gq_pos + 1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(t.genotypes[gt.gq_pos + 1] AS DOUBLE) = floor(CAST(t.genotypes[gt.gq_pos + 1] AS DOUBLE)) THEN CAST(CAST(t.genotypes[gt.gq_pos + 1] AS DOUBLE) AS BIGINT) END AS GQ,
      t.manifest_line, t.line_no, gt.gt_pos
    FROM typed_records t
    JOIN variant_file_headers vh ON vh.source_file = t.source_file
    JOIN header_samples gt ON gt.source_file = t.source_file
    WHERE len(t.genotypes) = len(vh.genotype_columns)
  )
  QUALIFY row_number() OVER (PARTITION BY var_uniqueID, sampleID ORDER BY manifest_line, line_no, gt_pos) = 1
),
record_sites AS (
  SELECT source_file, rec_id, chr || '_' || start || '_' || ref || '_' || alt AS site
  FROM var_complete
  QUALIFY row_number() OVER (PARTITION BY source_file, rec_id ORDER BY line_no DESC) = 1
),
resolved_pairs AS (
  SELECT m.manifest_line, c.line_no, m.pid, c.gene, s1.site AS site1, s2.site AS site2,
    c.gene || '_' || s1.site || '_' || s2.site AS pair_key, CASE WHEN regexp_full_match(c.num_aff, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND CAST(c.num_aff AS DOUBLE) = floor(CAST(c.num_aff AS DOUBLE)) THEN CAST(CAST(c.num_aff AS DOUBLE) AS BIGINT) END AS num_aff
  FROM comphet_complete c JOIN valid_manifest m ON c.source_file = m.comphet_file
  JOIN record_sites s1 ON s1.source_file = m.variant_file AND s1.rec_id = c.v1
  JOIN record_sites s2 ON s2.source_file = m.variant_file AND s2.rec_id = c.v2
)
